SELECT
    d.channel,
    d.fecha,
    d.sales::DECIMAL(28, 2) AS sales,
    sum(e.sales) FILTER (e.fecha > d.fecha - 7)::DECIMAL(28, 2) AS sales_7d,
    sum(e.sales)::DECIMAL(28, 2) AS sales_28d,
    sum(e.orders)::BIGINT AS orders_28d,
    sales_28d::DOUBLE / nullif(orders_28d, 0) AS avg_ticket_28d
FROM channel_days d
JOIN channel_days e ON e.channel = d.channel AND e.fecha BETWEEN d.fecha - 27 AND d.fecha
GROUP BY 1, 2, 3
