WITH counting AS (
    SELECT *
    FROM pagos_referenciados
    WHERE fecha_autorizacion IS NOT NULL
    QUALIFY referencia IS NULL
        OR row_number() OVER (PARTITION BY idventa, referencia ORDER BY id DESC) = 1
),
compared AS (
    SELECT
        s.id AS idventa,
        (s.total::DECIMAL(28, 2) - s.adeudo)::DECIMAL(28, 2) AS settled,
        coalesce(sum(p.monto), 0)::DECIMAL(28, 2) AS received,
        count(p.id) AS payments
    FROM ventas s
    LEFT JOIN counting p ON p.idventa = s.id
    GROUP BY 1, 2
)
SELECT
    *,
    (received - settled)::DECIMAL(28, 2) AS difference,
    CASE WHEN payments = 0 THEN 'no_payment' WHEN difference < 0 THEN 'short' ELSE 'over' END
        AS finding
FROM compared
WHERE received <> settled
