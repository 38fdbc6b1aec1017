SELECT
    l.id_salon, l.idcliente AS id_distribuidor, l.idsucursal,
    salon.full_name AS nombre_salon, distributor.full_name AS nombre_distribuidor,
    min(sale_day) AS first_day, max(sale_day) AS last_day,
    count(DISTINCT idventa_menudeo) AS retail_orders, count(DISTINCT idcatalogo) AS products,
    CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(importe), 0) AS DECIMAL(28, 2)) AS amount
FROM sale_lines l
LEFT JOIN named_customers salon ON salon.id = l.id_salon
LEFT JOIN named_customers distributor ON distributor.id = l.idcliente
WHERE sale_day > DATE '2024-12-31'
GROUP BY ALL
