WITH terms AS (
    SELECT *
    FROM configuracion_clientes_full
    WHERE idcliente IS NOT NULL AND idsucursal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idcliente, idsucursal ORDER BY id) = 1
),
monthly AS (
    SELECT t.idcliente, t.idsucursal, t.cuota, s.month_start, coalesce(sum(total), 0) AS bought
    FROM terms t
    LEFT JOIN dated_sales s
        ON s.idcliente_full = t.idcliente AND s.idsucursal = t.idsucursal AND s.sale_year = 2026
    WHERE t.cuota > 0
    GROUP BY 1, 2, 3, 4
)
SELECT
    idcliente,
    idsucursal,
    cuota,
    sum(bought)::DECIMAL(28, 2) AS sales,
    count(*) FILTER (bought >= cuota)::INT AS months_met,
    sales::DOUBLE / (12 * cuota::DOUBLE) AS attainment
FROM monthly
GROUP BY 1, 2, 3
