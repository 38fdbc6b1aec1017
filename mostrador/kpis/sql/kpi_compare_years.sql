SELECT
    division,
    CAST(month(fecha_venta) AS INT) AS month_number,
    coalesce(sum(importe) FILTER (sale_year = 2025), 0)::DECIMAL(28, 2) AS amount_a,
    coalesce(sum(importe) FILTER (sale_year = 2026), 0)::DECIMAL(28, 2) AS amount_b,
    count(DISTINCT idventa) FILTER (sale_year = 2025) AS orders_a,
    count(DISTINCT idventa) FILTER (sale_year = 2026) AS orders_b,
    (amount_b - amount_a)::DECIMAL(28, 2) AS difference,
    difference::DOUBLE / nullif(amount_a, 0) AS growth
FROM sale_lines
WHERE sale_year IN (2025, 2026)
GROUP BY 1, 2
