WITH sold AS (
    SELECT
        idcatalogo,
        producto,
        coalesce(sum(cantidad), 0)::BIGINT AS units,
        coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount,
        count(DISTINCT idventa) AS orders
    FROM sale_lines
    WHERE idcatalogo IS NOT NULL
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, idcatalogo) AS INT) AS product_rank, *
FROM sold
QUALIFY product_rank <= 10
