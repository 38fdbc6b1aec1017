WITH sold AS (
    SELECT
        month_start,
        division,
        idcatalogo,
        coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount,
        coalesce(sum(cantidad), 0)::BIGINT AS units
    FROM sale_lines
    WHERE channel = 'ecommerce' AND idcatalogo IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    month_start,
    division,
    row_number() OVER (PARTITION BY month_start, division ORDER BY amount DESC, idcatalogo)::INT
        AS product_rank,
    idcatalogo,
    amount,
    units
FROM sold
QUALIFY product_rank <= 3
