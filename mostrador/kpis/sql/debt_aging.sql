WITH owed AS (
    SELECT *, CAST(DATE '2026-12-31' - CAST(fecha_venta AS DATE) AS INT) AS age
    FROM ventas
    WHERE adeudo > 0
)
SELECT
    idcliente_full AS idcliente,
    idsucursal,
    count(*) AS open_orders,
    sum(adeudo)::DECIMAL(28, 2) AS debt,
    sum(if(age BETWEEN 0 AND 30, adeudo, 0))::DECIMAL(28, 2) AS debt_0_30,
    sum(if(age BETWEEN 31 AND 60, adeudo, 0))::DECIMAL(28, 2) AS debt_31_60,
    sum(if(age BETWEEN 61 AND 90, adeudo, 0))::DECIMAL(28, 2) AS debt_61_90,
    sum(if(age > 90, adeudo, 0))::DECIMAL(28, 2) AS debt_over_90,
    sum(if(age IS NULL, adeudo, 0))::DECIMAL(28, 2) AS debt_undated,
    max(age) AS oldest_age_days
FROM owed
WHERE age >= 0 OR age IS NULL
GROUP BY 1, 2
