SELECT
    c.id AS idcliente,
    CAST(min(m.fecha_venta) AS DATE) AS primer_compra,
    count(m.id) AS retail_orders
FROM clientes_full c
LEFT JOIN ventas_menudeo m ON m.idcliente_full = c.id
GROUP BY 1
