WITH monthly AS (
    SELECT
        month_start,
        coalesce(sum(total) FILTER (channel = 'ecommerce'), 0)::DECIMAL(28, 2) AS online_sales,
        count(*) FILTER (channel = 'ecommerce') AS online_orders,
        online_sales::DOUBLE / nullif(online_orders, 0) AS avg_ticket,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS all_sales,
        online_sales::DOUBLE / nullif(all_sales, 0) AS online_share
    FROM channel_sales
    GROUP BY 1
)
SELECT m.*, (m.online_sales - p.online_sales)::DOUBLE / nullif(p.online_sales, 0) AS growth
FROM monthly m
LEFT JOIN monthly p ON p.month_start = m.month_start - INTERVAL 1 MONTH
