SELECT
    grain,
    channel,
    CAST(date_trunc(grain, fecha) AS DATE) AS period_start,
    sum(sales)::DECIMAL(28, 2) AS sales,
    sum(orders)::BIGINT AS orders,
    sum(sales)::DOUBLE / nullif(sum(orders), 0) AS avg_ticket
FROM channel_days, (VALUES ('week'), ('month'), ('year')) grains(grain)
GROUP BY 1, 2, 3
