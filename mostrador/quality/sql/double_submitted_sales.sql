WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY idcliente_full, fecha_venta ORDER BY adeudo IS DISTINCT FROM 0, id
        ) AS copy_no
    FROM dated_sales
    WHERE idcliente_full IS NOT NULL
)
SELECT
    idcliente_full AS idcliente,
    fecha_venta,
    count(*) AS copies,
    count(*) FILTER (adeudo = 0) AS paid_copies,
    min(id) FILTER (copy_no = 1) AS kept_idventa,
    coalesce(sum(total) FILTER (copy_no > 1), 0)::DECIMAL(28, 2) AS excess_sales,
    coalesce(sum(adeudo) FILTER (copy_no > 1), 0)::DECIMAL(28, 2) AS excess_debt
FROM numbered
GROUP BY 1, 2
HAVING copies > 1
