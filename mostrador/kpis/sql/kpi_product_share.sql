WITH sold AS (
    SELECT sale_year, idcatalogo, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
    FROM sale_lines
    WHERE idcatalogo IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    CAST(row_number() OVER best_first AS INT) AS product_rank,
    amount::DOUBLE / nullif(sum(amount) OVER whole_year, 0) AS share,
    (sum(amount) OVER best_first)::DOUBLE / nullif(sum(amount) OVER whole_year, 0)
        AS cumulative_share
FROM sold
WINDOW
    whole_year AS (PARTITION BY sale_year),
    best_first AS (PARTITION BY sale_year ORDER BY amount DESC, idcatalogo)
