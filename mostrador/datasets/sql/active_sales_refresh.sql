SELECT
    id AS idventa,
    fecha_venta,
    idcliente_full AS idcliente,
    descuento,
    total AS total_precio_distribuidor,
    adeudo,
    extraido,
    empaquetado,
    timbrado,
    ventas_directas,
    status,
    CASE WHEN EXISTS (SELECT 1 FROM posted_line_kinds k WHERE k.idventa = s.id AND is_experience)
        THEN 'Experiencias' ELSE 'Productos' END AS tipo,
    idsucursal,
    (SELECT min(p.fecha_autorizacion) FROM pagos_referenciados p WHERE p.idventa = s.id)
        AS fecha_autorizacion
FROM dated_sales s
WHERE sale_year IN (2025, 2026)
