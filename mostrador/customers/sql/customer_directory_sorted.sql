SELECT
    row_number() OVER (ORDER BY codigo DESC NULLS LAST, idcliente, idsucursal NULLS LAST) AS row_no,
    codigo,
    idcliente,
    idsucursal,
    full_name AS nombre_cliente
FROM (SELECT DISTINCT idcliente, idsucursal FROM non_salon_terms) t
JOIN named_customers c ON c.id = t.idcliente
