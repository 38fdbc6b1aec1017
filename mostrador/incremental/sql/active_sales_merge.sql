SELECT
    s.id AS idventa,
    s.fecha_venta,
    s.total AS total_precio_distribuidor,
    min(p.fecha_autorizacion) AS fecha_autorizacion,
    CASE
        WHEN s.fecha_registro >= TIMESTAMP '2026-07-01' THEN 'inserted'
        WHEN min(p.fecha_autorizacion) IS DISTINCT FROM
            min(p.fecha_autorizacion) FILTER (p.fecha_registro < TIMESTAMP '2026-07-01')
            THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM dated_sales s
LEFT JOIN pagos_referenciados p ON p.idventa = s.id
WHERE s.sale_year IN (2025, 2026)
GROUP BY s.id, s.fecha_venta, s.total, s.fecha_registro
