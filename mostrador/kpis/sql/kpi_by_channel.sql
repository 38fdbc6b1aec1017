WITH yearly AS (
    SELECT sale_year, channel, coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales, count(*) AS orders
    FROM channel_sales
    GROUP BY 1, 2
)
SELECT
    *,
    sales::DOUBLE / orders AS avg_ticket,
    sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY sale_year), 0) AS share,
    CAST(rank() OVER (PARTITION BY sale_year ORDER BY sales DESC) AS INT) AS sales_rank
FROM yearly
