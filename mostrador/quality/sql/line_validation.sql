SELECT
    l.id,
    l.idventa_menudeo,
    l.idcatalogo,
    l.cantidad,
    l.precio_unitario,
    l.importe,
    CASE
        WHEN m.id IS NULL THEN 'no_sub_sale'
        WHEN s.id IS NULL THEN 'no_sale'
        WHEN s.fecha_venta IS NULL THEN 'undated_sale'
        WHEN p.id IS NULL THEN 'no_product'
        WHEN cantidad IS NULL OR precio_unitario IS NULL OR importe IS NULL THEN 'missing_value'
        WHEN importe <> cantidad * precio_unitario::DECIMAL(28, 2) THEN 'amount_mismatch'
    END AS reason
FROM detalle_venta_menudeo_temp l
LEFT JOIN ventas_menudeo m ON m.id = l.idventa_menudeo
LEFT JOIN ventas s ON s.id = m.idventa
LEFT JOIN catalogo p ON p.id = l.idcatalogo
WHERE reason IS NOT NULL
