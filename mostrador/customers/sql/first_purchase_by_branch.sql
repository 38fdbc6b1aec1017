SELECT idcliente_full AS idcliente, idsucursal, id AS idventa, sale_day AS primer_compra, total
FROM paid_sales
WHERE idsucursal IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idcliente_full, idsucursal ORDER BY fecha_venta, id) = 1
