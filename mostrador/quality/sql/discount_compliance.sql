WITH terms AS (
    SELECT *
    FROM configuracion_clientes_full
    QUALIFY row_number() OVER (PARTITION BY idcliente, idsucursal ORDER BY id) = 1
),
priced AS (
    SELECT s.*, t.descuento_pct, s.total::DECIMAL(28, 2) + s.descuento AS gross
    FROM ventas s
    JOIN terms t ON t.idcliente = s.idcliente_full AND t.idsucursal = s.idsucursal
)
SELECT
    id AS idventa,
    idcliente_full AS idcliente,
    idsucursal,
    descuento_pct AS agreed_pct,
    100 * descuento::DOUBLE / gross AS granted_pct,
    round(descuento - gross * descuento_pct * 0.01, 2)::DECIMAL(28, 2) AS excess_discount
FROM priced
WHERE gross > 0 AND abs(descuento - gross * descuento_pct * 0.01) > gross * 0.005
