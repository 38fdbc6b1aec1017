WITH waits AS (
    SELECT
        CAST(date_trunc('month', c.fecha_ingreso) AS DATE) AS signup_month,
        if(f.sale_day < c.fecha_ingreso, 0, f.sale_day - c.fecha_ingreso) AS wait
    FROM clientes_full c
    LEFT JOIN first_paid_sales f ON f.idcliente_full = c.id
    WHERE c.fecha_ingreso IS NOT NULL AND c.id IN (SELECT idcliente FROM non_salon_terms)
)
SELECT
    signup_month,
    count(*) AS customers,
    count(wait) AS activated,
    count(*) FILTER (wait <= 30) AS activated_30d,
    median(wait)::DOUBLE AS median_wait_days
FROM waits
GROUP BY 1
