SELECT
    month_start,
    idsucursal,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(*) AS orders,
    count(DISTINCT idcliente_full) AS customers,
    sales::DOUBLE / orders AS avg_ticket
FROM dated_sales
GROUP BY 1, 2
