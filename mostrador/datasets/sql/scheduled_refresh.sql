SELECT 'calendar' AS dataset, count(*) AS rows_loaded FROM calendario_comercial
UNION ALL
SELECT 'retail_detail', count(*) FROM sale_lines WHERE sale_day > DATE '2024-12-31'
UNION ALL
SELECT 'active_sales', count(*) FROM dated_sales WHERE sale_year IN (2025, 2026)
UNION ALL
SELECT 'first_purchase', count(*)
FROM clientes_full
WHERE id IN (SELECT idcliente_full FROM paid_sales)
    AND id IN (SELECT idcliente FROM non_salon_terms)
UNION ALL
SELECT 'customer_view', count(*)
FROM (SELECT DISTINCT idcliente, idsucursal FROM non_salon_terms)
WHERE idcliente IN (SELECT id FROM clientes_full)
