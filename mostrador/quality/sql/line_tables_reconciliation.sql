WITH staging AS (
    SELECT idventa_menudeo, idcatalogo, cantidad, importe FROM detalle_venta_menudeo_temp
),
posted AS (
    SELECT idventa_menudeo, idcatalogo, cantidad, importe FROM detalle_venta_menudeo
),
differing AS (
    SELECT idventa_menudeo FROM (FROM staging EXCEPT ALL FROM posted)
    UNION
    SELECT idventa_menudeo FROM (FROM posted EXCEPT ALL FROM staging)
),
both_sides AS (
    SELECT false AS is_posted, * FROM staging
    UNION ALL
    SELECT true, * FROM posted
)
SELECT
    l.idventa_menudeo,
    CASE
        WHEN bool_and(NOT is_posted) THEN 'staging_only'
        WHEN bool_and(is_posted) THEN 'posted_only'
        ELSE 'different'
    END AS finding,
    count(*) FILTER (NOT is_posted) AS staging_lines,
    count(*) FILTER (is_posted) AS posted_lines,
    coalesce(sum(importe) FILTER (NOT is_posted), 0)::DECIMAL(28, 2) AS staging_amount,
    coalesce(sum(importe) FILTER (is_posted), 0)::DECIMAL(28, 2) AS posted_amount
FROM both_sides l
JOIN differing d ON d.idventa_menudeo IS NOT DISTINCT FROM l.idventa_menudeo
GROUP BY 1
