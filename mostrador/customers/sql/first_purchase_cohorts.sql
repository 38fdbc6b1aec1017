WITH sizes AS (
    SELECT month_start, count(*) AS cohort_size FROM first_paid_sales GROUP BY 1
)
SELECT
    f.month_start AS cohort_month,
    CAST(date_diff('month', f.month_start, s.month_start) AS INT) AS months_since,
    cohort_size,
    count(DISTINCT s.idcliente_full) AS active_customers,
    coalesce(sum(s.total), 0)::DECIMAL(28, 2) AS sales,
    active_customers / cohort_size AS retention
FROM paid_sales s
JOIN first_paid_sales f ON f.idcliente_full = s.idcliente_full
JOIN sizes ON sizes.month_start = f.month_start
GROUP BY 1, 2, 3
