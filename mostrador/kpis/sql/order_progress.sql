SELECT
    month_start,
    idsucursal,
    count(*) AS orders,
    count(*) FILTER (adeudo = 0) AS paid,
    count(*) FILTER (extraido = 1) AS picked,
    count(*) FILTER (empaquetado = 1) AS packed,
    count(*) FILTER (timbrado = 1) AS stamped,
    count(*) FILTER (adeudo = 0 AND extraido = 1 AND empaquetado = 1 AND timbrado = 1) AS completed,
    count(*) FILTER (adeudo = 0 AND empaquetado IS DISTINCT FROM 1) AS paid_not_packed,
    completed / orders AS completion_rate
FROM dated_sales
GROUP BY 1, 2
