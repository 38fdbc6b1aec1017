WITH recent AS (
    SELECT * FROM sale_lines WHERE sale_day > DATE '2024-12-31'
),
salon_branches AS (
    SELECT DISTINCT idcliente, idsucursal
    FROM configuracion_clientes_full
    WHERE idcliente IN (SELECT id FROM clientes_full)
),
extracts AS (
    SELECT false AS is_legacy, * FROM recent
    UNION ALL
    SELECT true, l.* FROM recent l LEFT JOIN salon_branches b ON b.idcliente = l.id_salon
)
SELECT
    month_start,
    idsucursal,
    count(*) FILTER (NOT is_legacy) AS line_count,
    coalesce(sum(importe) FILTER (NOT is_legacy), 0)::DECIMAL(28, 2) AS amount,
    count(*) FILTER (is_legacy) AS legacy_line_count,
    coalesce(sum(importe) FILTER (is_legacy), 0)::DECIMAL(28, 2) AS legacy_amount,
    (legacy_amount - amount)::DOUBLE / nullif(amount, 0) AS overstatement
FROM extracts
GROUP BY 1, 2
