SELECT
    c.full_name AS nombre_cliente,
    s.id AS idventa,
    c.id AS idcliente,
    s.sale_day AS primer_compra,
    min(CAST(p.fecha_autorizacion AS DATE)) AS fecha_pago,
    min(t.idsucursal) AS idsucursal
FROM first_paid_sales s
JOIN named_customers c ON c.id = s.idcliente_full
JOIN non_salon_terms t ON t.idcliente = c.id
LEFT JOIN pagos_referenciados p ON p.idventa = s.id
GROUP BY 1, 2, 3, 4
