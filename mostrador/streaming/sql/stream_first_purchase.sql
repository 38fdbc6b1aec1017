SELECT
    idcliente_full AS idcliente,
    id AS idventa,
    sale_day AS primer_compra,
    idsucursal,
    (SELECT count(*) FROM paid_sales s WHERE s.idcliente_full = f.idcliente_full) AS paid_orders
FROM first_paid_sales f
