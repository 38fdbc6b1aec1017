SELECT
    s.month_start,
    CASE
        WHEN s.idcliente_full IS NULL THEN 'anonymous'
        WHEN s.id = f.id THEN 'first'
        WHEN s.fecha_venta > f.fecha_venta OR s.fecha_venta = f.fecha_venta AND s.id > f.id
            THEN 'repeat'
        ELSE 'before_first'
    END AS purchase_kind,
    count(*) AS orders,
    count(DISTINCT s.idcliente_full) AS customers,
    coalesce(sum(s.total), 0)::DECIMAL(28, 2) AS sales,
    sales::DOUBLE / orders AS avg_ticket
FROM dated_sales s
LEFT JOIN first_paid_sales f ON f.idcliente_full = s.idcliente_full
GROUP BY 1, 2
