SELECT
    anio_comercial,
    mes_comercial,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(s.id) AS orders,
    coalesce(sum(total) FILTER (campania IS NOT NULL), 0)::DECIMAL(28, 2) AS campaign_sales,
    count(DISTINCT c.fecha) FILTER (dia_habil) AS working_days,
    sales::DOUBLE / nullif(working_days, 0) AS sales_per_working_day
FROM calendario_comercial c
FULL JOIN dated_sales s ON s.sale_day = c.fecha
GROUP BY 1, 2
