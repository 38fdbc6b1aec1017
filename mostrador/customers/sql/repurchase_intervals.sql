WITH gaps AS (
    SELECT *, sale_day - lag(sale_day) OVER (PARTITION BY idcliente_full ORDER BY sale_day) AS gap
    FROM (SELECT DISTINCT idcliente_full, sale_day FROM dated_sales)
    WHERE idcliente_full IS NOT NULL
)
SELECT
    idcliente_full AS idcliente,
    count(*) AS purchase_days,
    min(sale_day) AS first_day,
    max(sale_day) AS last_day,
    avg(gap) AS mean_gap_days,
    median(gap)::DOUBLE AS median_gap_days,
    max(gap)::INT AS max_gap_days
FROM gaps
GROUP BY 1
