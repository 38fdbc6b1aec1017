WITH billing AS (
    SELECT
        idcliente_full AS id_distribuidor,
        sale_year,
        count(*) AS orders,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS billed
    FROM dated_sales
    WHERE idcliente_full IS NOT NULL
    GROUP BY 1, 2
),
resold AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(importe), 0)::DECIMAL(28, 2)
            FROM sale_lines l
            WHERE l.idcliente = b.id_distribuidor AND l.sale_year = b.sale_year
        ) AS public_amount,
        (
            SELECT count(DISTINCT m.idcliente_full)
            FROM dated_sales s
            JOIN ventas_menudeo m ON m.idventa = s.id
            WHERE s.idcliente_full = b.id_distribuidor AND s.sale_year = b.sale_year
        ) AS salons
    FROM billing b
)
SELECT
    *,
    (public_amount - billed)::DECIMAL(28, 2) AS margin,
    margin::DOUBLE / nullif(public_amount, 0) AS margin_rate
FROM resold
