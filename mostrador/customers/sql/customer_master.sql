WITH chosen AS (
    SELECT *
    FROM typed_terms
    QUALIFY row_number() OVER (PARTITION BY idcliente ORDER BY idsucursal NULLS LAST, id) = 1
)
SELECT
    c.id AS idcliente,
    c.full_name AS nombre_cliente,
    t.idsucursal,
    t.tipo,
    CASE WHEN lower(t.tipo) = 'salon' THEN n.nombre END AS nivel,
    d.full_name AS director,
    e.full_name AS ejecutivo,
    o.full_name AS coordinador,
    t.cuota,
    t.descuento_pct AS descuento,
    (SELECT count(DISTINCT idsucursal)::INT FROM typed_terms WHERE idcliente = c.id) AS branches
FROM named_customers c
LEFT JOIN chosen t ON t.idcliente = c.id
LEFT JOIN listas_maestras n ON n.lista = 'configuracion_salones' AND n.id = t.idnivel
LEFT JOIN named_managers d ON d.rol = 'director' AND d.id = t.iddirector
LEFT JOIN named_managers e ON e.rol = 'ejecutivo' AND e.id = t.idejecutivo
LEFT JOIN named_managers o ON o.rol = 'coordinador' AND o.id = t.idcoordinador
