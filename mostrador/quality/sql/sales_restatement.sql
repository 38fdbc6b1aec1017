WITH arrivals AS (
    SELECT *, fecha_registro::DATE - last_day(sale_day) AS days_late FROM dated_sales
)
SELECT
    month_start,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(*) AS orders,
    coalesce(sum(total) FILTER (days_late <= 3), 0)::DECIMAL(28, 2) AS sales_at_close,
    count(*) FILTER (days_late <= 3) AS orders_at_close,
    greatest(max(days_late), 0)::INT AS settled_after_days,
    (sales - sales_at_close)::DOUBLE / nullif(sales_at_close, 0) AS restatement
FROM arrivals
GROUP BY 1
