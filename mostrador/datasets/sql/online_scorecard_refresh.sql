WITH online AS (
    SELECT * FROM sale_lines WHERE channel = 'ecommerce'
),
periodic(grain, period_start, step, one_year) AS (
    SELECT 'week', CAST(date_trunc('week', sale_day) AS DATE), INTERVAL 7 DAY, INTERVAL 364 DAY, *
    FROM online
    UNION ALL
    SELECT 'month', month_start, INTERVAL 1 MONTH, INTERVAL 1 YEAR, * FROM online
    UNION ALL
    SELECT 'year', make_date(sale_year, 1, 1), INTERVAL 1 YEAR, INTERVAL 1 YEAR, * FROM online
),
totals AS (
    SELECT
        grain, period_start, CAST(2 - bit_count(grouping(division, idcatalogo)) AS INT) AS depth,
        division, idcatalogo,
        CAST(coalesce(sum(importe), 0) AS DECIMAL(28, 2)) AS amount,
        CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS units,
        count(DISTINCT idventa) AS orders,
        CAST(amount AS DOUBLE) / orders AS avg_ticket,
        CAST(period_start - any_value(step) AS DATE) AS previous_start,
        CAST(period_start - any_value(one_year) AS DATE) AS year_ago_start
    FROM periodic
    GROUP BY grain, period_start, ROLLUP (division, idcatalogo)
)
SELECT
    t.* EXCLUDE (previous_start, year_ago_start),
    CAST(t.amount AS DOUBLE) / nullif(whole.amount, 0) AS share,
    p.amount AS previous_amount,
    p.avg_ticket AS previous_ticket,
    y.amount AS year_ago_amount,
    CAST(t.amount - p.amount AS DOUBLE) / nullif(p.amount, 0) AS growth
FROM totals t
JOIN totals whole
    ON whole.depth = 0 AND whole.grain = t.grain AND whole.period_start = t.period_start
LEFT JOIN totals p ON p.grain = t.grain AND p.depth = t.depth AND p.period_start = t.previous_start
    AND p.division IS NOT DISTINCT FROM t.division
    AND p.idcatalogo IS NOT DISTINCT FROM t.idcatalogo
LEFT JOIN totals y ON y.grain = t.grain AND y.depth = t.depth AND y.period_start = t.year_ago_start
    AND y.division IS NOT DISTINCT FROM t.division
    AND y.idcatalogo IS NOT DISTINCT FROM t.idcatalogo
