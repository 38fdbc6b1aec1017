SELECT
    sale_day AS fecha,
    channel,
    count(*) AS orders,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    sales::DOUBLE / orders AS avg_ticket
FROM channel_sales
GROUP BY 1, 2
