WITH by_customer AS (
    SELECT idcliente, count(*) AS config_rows FROM configuracion_clientes_full GROUP BY 1
),
by_branch AS (
    SELECT idcliente, idsucursal, count(*) AS config_rows
    FROM configuracion_clientes_full
    WHERE idsucursal IS NOT NULL
    GROUP BY 1, 2
),
lookups AS (
    SELECT
        'customer' AS lookup_key,
        idcliente,
        NULL::INT AS idsucursal,
        config_rows,
        (SELECT count(*) FROM ventas WHERE idcliente_full = k.idcliente) AS sales_affected
    FROM by_customer k
    UNION ALL
    SELECT
        'customer_branch',
        *,
        (
            SELECT count(*)
            FROM ventas
            WHERE idcliente_full = k.idcliente AND idsucursal = k.idsucursal
        )
    FROM by_branch k
)
SELECT *, sales_affected * (config_rows - 1) AS extra_rows
FROM lookups
WHERE idcliente IS NOT NULL AND config_rows > 1
