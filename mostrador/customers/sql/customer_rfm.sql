WITH profiles AS (
    SELECT
        idcliente_full AS idcliente,
        CAST(DATE '2026-12-31' - max(sale_day) AS INT) AS recency_days,
        count(*) AS orders,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales
    FROM dated_sales
    WHERE idcliente_full IS NOT NULL AND sale_day <= DATE '2026-12-31'
    GROUP BY 1
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
