WITH periods AS (
    SELECT
        grain,
        months,
        CAST(date_trunc(grain, fecha_venta) AS DATE) AS period_start,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales
    FROM dated_sales, (VALUES ('month', 1), ('year', 12)) grains(grain, months)
    GROUP BY 1, 2, 3
)
SELECT
    p.grain,
    p.period_start,
    p.sales,
    previous.sales AS previous_sales,
    (p.sales - previous.sales)::DOUBLE / nullif(previous.sales, 0) AS growth,
    year_ago.sales AS year_ago_sales,
    (p.sales - year_ago.sales)::DOUBLE / nullif(year_ago.sales, 0) AS growth_year_ago
FROM periods p
LEFT JOIN periods previous
    ON previous.grain = p.grain AND previous.period_start = p.period_start - to_months(p.months)
LEFT JOIN periods year_ago
    ON year_ago.grain = p.grain AND year_ago.period_start = p.period_start - INTERVAL 1 YEAR
