WITH sold AS (
    SELECT
        division,
        idcatalogo,
        sum(importe) FILTER (sale_year = 2025) AS a,
        sum(importe) FILTER (sale_year = 2026) AS b,
        sum(cantidad) FILTER (sale_year = 2025) AS units_a,
        sum(cantidad) FILTER (sale_year = 2026) AS units_b
    FROM sale_lines
    WHERE sale_year IN (2025, 2026)
        AND cantidad > 0 AND importe IS NOT NULL AND idcatalogo IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    division,
    coalesce(sum(a), 0)::DECIMAL(28, 2) AS amount_a,
    coalesce(sum(b), 0)::DECIMAL(28, 2) AS amount_b,
    coalesce(sum((units_b - units_a) * a::DOUBLE / units_a), 0) AS volume_effect,
    coalesce(sum(b::DOUBLE - units_b * a::DOUBLE / units_a), 0) AS price_effect,
    coalesce(sum(b) FILTER (a IS NULL), 0)::DECIMAL(28, 2) AS gained,
    coalesce(sum(a) FILTER (b IS NULL), 0)::DECIMAL(28, 2) AS lost
FROM sold
GROUP BY 1
