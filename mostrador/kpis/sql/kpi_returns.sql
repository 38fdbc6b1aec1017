SELECT
    sale_year,
    division,
    coalesce(sum(cantidad) FILTER (cantidad > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(cantidad) FILTER (cantidad < 0), 0)::BIGINT AS units_returned,
    coalesce(sum(importe) FILTER (cantidad > 0), 0)::DECIMAL(28, 2) AS amount_sold,
    coalesce(-sum(importe) FILTER (cantidad < 0), 0)::DECIMAL(28, 2) AS amount_returned,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM sale_lines
WHERE cantidad <> 0
GROUP BY 1, 2
