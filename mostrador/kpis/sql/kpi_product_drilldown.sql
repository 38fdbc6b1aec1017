WITH totals AS (
    SELECT
        CAST(2 - grouping(division) - grouping(idcatalogo) AS INT) AS depth,
        division,
        idcatalogo,
        coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount,
        coalesce(sum(cantidad), 0)::BIGINT AS units,
        count(DISTINCT idventa) AS orders
    FROM sale_lines
    GROUP BY ROLLUP (division, idcatalogo)
    HAVING count(*) > 0
)
SELECT t.*, t.amount::DOUBLE / nullif(parent.amount, 0) AS share_of_parent
FROM totals t
LEFT JOIN totals parent
    ON parent.depth = t.depth - 1
    AND (parent.depth = 0 OR parent.division IS NOT DISTINCT FROM t.division)
