SELECT
    CAST(grouping(sale_year, idsucursal, channel, division) AS INT) AS all_mask,
    sale_year,
    idsucursal,
    channel,
    division,
    coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount,
    coalesce(sum(cantidad), 0)::BIGINT AS units,
    count(DISTINCT idventa) AS orders,
    amount::DOUBLE / orders AS avg_ticket
FROM sale_lines
GROUP BY CUBE (sale_year, idsucursal, channel, division)
HAVING count(*) > 0
