"""KPIs for the sales dashboard.

`sales` is always revenue at distributor price, summed over sale headers; `amount` is revenue at
public price, summed over lines. Sales without a date are excluded, and null amounts count as zero.
Shares, ranks and comparisons use window functions over rows already aggregated by period. Jobs that
accept a `channel`, such as "ecommerce", include only that channel's sales.
"""
