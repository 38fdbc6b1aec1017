WITH typed AS (
    SELECT
        *,
        EXISTS (SELECT 1 FROM posted_line_kinds WHERE idventa = s.id AND is_experience) experiences,
        EXISTS (SELECT 1 FROM posted_line_kinds WHERE idventa = s.id AND NOT is_experience) products
    FROM dated_sales s
)
SELECT
    month_start,
    if(experiences, 'Experiencias', 'Productos') AS tipo,
    count(*) AS orders,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(*) FILTER (experiences AND products) AS mixed_orders,
    count(*) FILTER (NOT experiences AND NOT products) AS orders_without_lines
FROM typed
GROUP BY 1, 2
