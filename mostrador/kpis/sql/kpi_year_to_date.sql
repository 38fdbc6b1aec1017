WITH monthly AS (
    SELECT idsucursal, sale_year, month_start, coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales
    FROM dated_sales
    GROUP BY 1, 2, 3
)
SELECT
    m.idsucursal,
    m.month_start,
    m.sales,
    sum(if(e.sale_year = m.sale_year, e.sales, 0))::DECIMAL(28, 2) AS ytd_sales,
    sum(if(e.sale_year = m.sale_year - 1, e.sales, 0))::DECIMAL(28, 2) AS previous_ytd_sales,
    (ytd_sales - previous_ytd_sales)::DOUBLE / nullif(previous_ytd_sales, 0) AS ytd_growth
FROM monthly m
JOIN monthly e
    ON e.idsucursal IS NOT DISTINCT FROM m.idsucursal
    AND month(e.month_start) <= month(m.month_start)
GROUP BY 1, 2, 3
