WITH judged AS (
    SELECT
        s.*,
        (SELECT count(*) FROM sale_lines WHERE idventa = s.id) AS line_count,
        (SELECT sum(importe) FROM sale_lines WHERE idventa = s.id) AS amount,
        (
            SELECT list(tipo) FROM typed_terms t
            WHERE t.idcliente = s.idcliente_full AND t.idsucursal = s.idsucursal
        ) AS types,
        CASE
            WHEN NOT EXISTS (FROM clientes_full WHERE id = s.idcliente_full) THEN 'no_customer'
            WHEN idsucursal IS NULL THEN 'no_branch'
        END AS unplaced
    FROM dated_sales s
    WHERE sale_year IN (2025, 2026)
),
totals AS (
    SELECT
        month_start,
        CASE
            WHEN unplaced IS NOT NULL THEN unplaced
            WHEN types IS NULL THEN 'not_configured'
            WHEN len([name FOR name IN types IF lower(name) <> 'salon']) > 0 THEN 'covered'
            WHEN list_count(types) > 0 THEN 'salon'
            ELSE 'no_type'
        END AS finding,
        count(*) AS orders,
        count(DISTINCT idcliente_full) AS customers,
        CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS sales,
        CAST(sum(line_count) AS BIGINT) AS line_count,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS public_amount
    FROM judged
    GROUP BY ALL
)
SELECT *, CAST(sales AS DOUBLE) / nullif(sum(sales) OVER (PARTITION BY month_start), 0) AS share
FROM totals
