WITH monthly AS (
    SELECT idcatalogo, month_start, precio_unitario AS list_price
    FROM sale_lines
    WHERE cantidad > 0 AND precio_unitario > 0 AND importe IS NOT NULL AND idcatalogo IS NOT NULL
        AND idpromocion IS NULL AND idoferta IS NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY idcatalogo, month_start ORDER BY count(*) DESC, precio_unitario DESC
    ) = 1
),
changes AS (
    SELECT *, lag(list_price) OVER (PARTITION BY idcatalogo ORDER BY month_start) AS previous
    FROM monthly
    QUALIFY list_price IS DISTINCT FROM previous
)
SELECT
    idcatalogo,
    month_start AS valid_from,
    (
        SELECT min(month_start) - 1
        FROM changes
        WHERE idcatalogo = c.idcatalogo AND month_start > c.month_start
    ) AS valid_to,
    list_price,
    (list_price - previous)::DOUBLE / previous AS price_change
FROM changes c
