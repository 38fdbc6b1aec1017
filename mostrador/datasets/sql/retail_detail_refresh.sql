SELECT
    l.sale_day AS fecha_venta,
    l.idventa,
    l.idsucursal,
    CASE WHEN EXISTS (
        SELECT 1 FROM typed_terms t WHERE t.idcliente = l.idcliente AND t.idsucursal = l.idsucursal
    ) THEN distributor.full_name END AS nombre_distribuidor,
    l.idcliente AS id_distribuidor,
    l.id_salon,
    CASE WHEN EXISTS (
        SELECT 1 FROM typed_terms t WHERE t.idcliente = l.id_salon
    ) THEN salon.full_name END AS nombre_salon,
    l.status AS status_venta,
    l.idventa_menudeo,
    l.idcatalogo,
    l.idpromocion,
    l.idoferta,
    l.producto AS nombre_producto,
    l.cantidad,
    l.precio_unitario AS precio_unitario_publico,
    l.importe AS importe_precio_publico,
    l.division
FROM sale_lines l
LEFT JOIN named_customers distributor ON distributor.id = l.idcliente
LEFT JOIN named_customers salon ON salon.id = l.id_salon
WHERE l.sale_day > DATE '2024-12-31'
