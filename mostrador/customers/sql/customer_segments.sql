SELECT
    t.idcliente,
    t.idsucursal,
    c.codigo,
    CASE t.idsucursal WHEN 1 THEN 'AVN' WHEN 2 THEN 'ANQ' END AS empresa,
    coalesce(arg_min(r.etiqueta, r.prioridad), 'distribuidor') AS segment,
    min(r.prioridad) AS prioridad,
    count(r.prioridad) AS rules_matched
FROM (SELECT DISTINCT idcliente, idsucursal FROM configuracion_clientes_full) t
JOIN clientes_full c ON c.id = t.idcliente
LEFT JOIN reglas_segmento r ON r.codigo = c.codigo AND r.idsucursal = t.idsucursal
GROUP BY 1, 2, 3
