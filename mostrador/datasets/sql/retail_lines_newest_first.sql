SELECT
    row_number() OVER (
        ORDER BY l.fecha_venta DESC, idventa, id, idcatalogo NULLS LAST, importe NULLS LAST
    ) AS row_no,
    sale_day AS fecha_venta,
    idventa,
    id AS line_id,
    idcatalogo,
    importe
FROM sale_lines l
WHERE sale_day > DATE '2024-12-31'
