WITH chosen AS (
    SELECT *
    FROM non_salon_terms
    QUALIFY row_number() OVER (PARTITION BY idcliente, idsucursal ORDER BY id) = 1
)
SELECT
    t.idcliente,
    t.tipo,
    c.full_name AS nombre_cliente,
    c.telefono,
    c.email,
    (SELECT nombre FROM listas_maestras WHERE lista = 'pais' AND id = c.idpais) AS pais,
    (SELECT nombre FROM listas_maestras WHERE lista = 'municipios' AND id = c.idmunicipio)
        AS municipio,
    (SELECT nombre FROM listas_maestras WHERE lista = 'estados' AND id = c.idestado) AS estado,
    (SELECT nombre FROM listas_maestras WHERE lista = 'regiones' AND id = c.idmunicipio)
        AS regioncomercial_municipio,
    (SELECT nombre FROM listas_maestras WHERE lista = 'regiones' AND id = c.idregion)
        AS regioncomercial,
    c.colonia,
    c.calle_numero,
    c.cp,
    (SELECT nombre FROM listas_maestras WHERE lista = 'zonas' AND id = c.idzona) AS zona_comercial,
    c.zona AS zona_cliente,
    c.status AS status_cliente,
    (
        SELECT d.full_name
        FROM typed_terms any_row
        JOIN named_managers d ON d.rol = 'director' AND d.id = any_row.iddirector
        WHERE any_row.idcliente = t.idcliente AND d.idsucursal = t.idsucursal
        ORDER BY d.id
        LIMIT 1
    ) AS director,
    (
        SELECT full_name
        FROM named_managers
        WHERE rol = 'ejecutivo' AND id = t.idejecutivo AND t.idsucursal IS NOT NULL
    ) AS ejecutivo,
    (
        SELECT full_name
        FROM named_managers
        WHERE rol = 'coordinador' AND id = t.idcoordinador AND t.idsucursal IS NOT NULL
    ) AS coordinador,
    t.cuota_inicial,
    c.fecha_ingreso,
    t.cuota,
    t.descuento_pct AS descuento,
    (SELECT min(sale_day) FROM paid_sales WHERE idcliente_full = c.id AND idsucursal = t.idsucursal)
        AS fecha_pago_primer_compra,
    t.idsucursal,
    CASE t.idsucursal WHEN 1 THEN 'AVN' WHEN 2 THEN 'ANQ' END AS empresa,
    c.codigo,
    coalesce((
        SELECT arg_min(etiqueta, prioridad)
        FROM reglas_segmento
        WHERE codigo = c.codigo AND idsucursal = t.idsucursal
    ), 'distribuidor') AS filtro_tipo_distribuidor
FROM chosen t
JOIN named_customers c ON c.id = t.idcliente
