SELECT
    id AS line_id,
    sale_day AS fecha_venta,
    idventa,
    idsucursal,
    id_salon,
    idcatalogo,
    producto AS nombre_producto,
    division,
    cantidad,
    importe AS importe_precio_publico
FROM sale_lines
WHERE sale_day > DATE '2024-12-31'
