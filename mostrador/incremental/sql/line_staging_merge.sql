WITH newest AS (
    SELECT id, idventa_menudeo, idcatalogo, cantidad, importe
    FROM detalle_venta_menudeo_temp
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY fecha_registro DESC, cantidad DESC NULLS LAST, importe DESC NULLS LAST,
            idcatalogo DESC NULLS LAST, idventa_menudeo DESC NULLS LAST
    )
)
SELECT
    n.*,
    CASE
        WHEN p.id IS NULL THEN 'inserted'
        WHEN n.idventa_menudeo IS DISTINCT FROM p.idventa_menudeo
            OR n.idcatalogo IS DISTINCT FROM p.idcatalogo
            OR n.cantidad IS DISTINCT FROM p.cantidad
            OR n.importe IS DISTINCT FROM p.importe
            THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM newest n
LEFT JOIN detalle_venta_menudeo p ON p.id = n.id
UNION ALL
SELECT id, idventa_menudeo, idcatalogo, cantidad, importe, 'unchanged'
FROM detalle_venta_menudeo
WHERE id NOT IN (SELECT id FROM newest)
