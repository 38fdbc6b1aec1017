SELECT
    month_start,
    count(*) AS line_count,
    coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount,
    count(*) FILTER (fecha_registro >= TIMESTAMP '2026-07-01') AS late_lines,
    late_lines > 0 AS rewritten
FROM sale_lines
WHERE sale_day > DATE '2024-12-31'
GROUP BY 1
