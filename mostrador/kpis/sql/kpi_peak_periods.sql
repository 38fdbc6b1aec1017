WITH periods AS (
    SELECT
        grain,
        CAST(date_trunc(grain, fecha_venta) AS DATE) AS period_start,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
        count(*) AS orders
    FROM channel_sales, (VALUES ('day'), ('week'), ('month')) grains(grain)
    WHERE channel = 'ecommerce'
    GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY grain ORDER BY sales DESC) AS INT) AS sales_rank
FROM periods
QUALIFY sales_rank <= 5
