WITH priced AS (
    SELECT *
    FROM detalle_venta_menudeo_temp
    WHERE cantidad > 0 AND importe IS NOT NULL AND idcatalogo IS NOT NULL
),
regular AS (
    SELECT idcatalogo, sum(importe)::DOUBLE / sum(cantidad) AS price
    FROM priced
    WHERE idpromocion IS NULL AND idoferta IS NULL
    GROUP BY 1
),
deals AS (
    SELECT 'promotion' AS deal_kind, idpromocion AS deal_id, * FROM priced
    UNION ALL
    SELECT 'offer', idoferta, * FROM priced
)
SELECT
    deal_kind,
    deal_id,
    count(*) AS line_count,
    sum(cantidad)::BIGINT AS units,
    sum(importe)::DECIMAL(28, 2) AS amount,
    count(DISTINCT idventa_menudeo) AS retail_orders,
    sum(cantidad * price) AS regular_value,
    sum(importe) FILTER (price IS NOT NULL)::DOUBLE / nullif(regular_value, 0) AS price_ratio
FROM deals
LEFT JOIN regular USING (idcatalogo)
WHERE deal_id IS NOT NULL
GROUP BY 1, 2
