WITH parents AS (
    SELECT 'clientes_full' AS parent, id FROM clientes_full
    UNION ALL SELECT 'ventas', id FROM ventas
    UNION ALL SELECT 'ventas_menudeo', id FROM ventas_menudeo
    UNION ALL SELECT 'catalogo', id FROM catalogo
    UNION ALL SELECT 'list ' || lista, id FROM listas_maestras
),
relations(child_table, child_column, parent, refs) AS (
    SELECT 'ventas', 'idcliente_full', 'clientes_full', list(idcliente_full)
    FROM ventas
    UNION ALL
    SELECT 'ventas_menudeo', 'idcliente_full', 'clientes_full', list(idcliente_full)
    FROM ventas_menudeo
    UNION ALL
    SELECT 'configuracion_clientes_full', 'idcliente', 'clientes_full', list(idcliente)
    FROM configuracion_clientes_full
    UNION ALL
    SELECT 'ventas_menudeo', 'idventa', 'ventas', list(idventa)
    FROM ventas_menudeo
    UNION ALL
    SELECT 'pagos_referenciados', 'idventa', 'ventas', list(idventa)
    FROM pagos_referenciados
    UNION ALL
    SELECT 'detalle_venta_menudeo', 'idventa_menudeo', 'ventas_menudeo', list(idventa_menudeo)
    FROM detalle_venta_menudeo
    UNION ALL
    SELECT 'detalle_venta_menudeo_temp', 'idventa_menudeo', 'ventas_menudeo', list(idventa_menudeo)
    FROM detalle_venta_menudeo_temp
    UNION ALL
    SELECT 'detalle_venta_menudeo', 'idcatalogo', 'catalogo', list(idcatalogo)
    FROM detalle_venta_menudeo
    UNION ALL
    SELECT 'detalle_venta_menudeo_temp', 'idcatalogo', 'catalogo', list(idcatalogo)
    FROM detalle_venta_menudeo_temp
    UNION ALL
    SELECT 'catalogo', 'division', 'list divisiones', list(division)
    FROM catalogo
    UNION ALL
    SELECT 'configuracion_clientes_full', 'idtipo', 'list tipos_cliente', list(idtipo)
    FROM configuracion_clientes_full
),
refs AS (
    SELECT child_table, child_column, parent, unnest(refs) AS ref FROM relations
)
SELECT
    r.child_table,
    r.child_column,
    count(c.parent) AS row_count,
    count(c.parent) FILTER (c.ref IS NULL) AS null_rows,
    count(c.ref) FILTER (p.id IS NULL) AS orphan_rows,
    count(DISTINCT c.ref) FILTER (p.id IS NULL) AS orphan_keys
FROM relations r
LEFT JOIN refs c USING (child_table, child_column)
LEFT JOIN parents p ON p.parent = c.parent AND p.id = c.ref
GROUP BY 1, 2
