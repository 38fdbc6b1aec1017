SELECT
    CAST(3 - grouping(p.nombre) - grouping(e.nombre) - grouping(m.nombre) AS INT) AS depth,
    p.nombre AS pais,
    e.nombre AS estado,
    m.nombre AS municipio,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(*) AS orders,
    count(DISTINCT idcliente_full) AS customers
FROM dated_sales s
LEFT JOIN clientes_full c ON c.id = s.idcliente_full
LEFT JOIN listas_maestras p ON p.lista = 'pais' AND p.id = c.idpais
LEFT JOIN listas_maestras e ON e.lista = 'estados' AND e.id = c.idestado
LEFT JOIN listas_maestras m ON m.lista = 'municipios' AND m.id = c.idmunicipio
GROUP BY ROLLUP (p.nombre, e.nombre, m.nombre)
HAVING count(*) > 0
