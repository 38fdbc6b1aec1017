SELECT
    s.id AS idventa,
    s.sale_day AS fecha,
    s.idcliente_full AS idcliente,
    s.idsucursal,
    c.anio_comercial,
    c.mes_comercial,
    c.semana_comercial,
    s.channel,
    s.id IN (SELECT id FROM first_paid_sales) AS is_first_purchase,
    s.total AS total_precio_distribuidor,
    (SELECT count(*) FROM sale_lines l WHERE l.idventa = s.id) AS line_count,
    (SELECT coalesce(sum(importe), 0) FROM sale_lines l WHERE l.idventa = s.id)::DECIMAL(28, 2)
        AS importe_precio_publico
FROM channel_sales s
LEFT JOIN calendario_comercial c ON c.fecha = s.sale_day
WHERE s.sale_year IN (2025, 2026)
