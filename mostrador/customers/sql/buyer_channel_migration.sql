WITH main_channels AS (
    SELECT m.idcliente_full AS buyer, s.sale_year, s.channel, count(*) AS orders
    FROM ventas_menudeo m
    JOIN channel_sales s ON s.id = m.idventa
    WHERE m.idcliente_full IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY buyer, sale_year ORDER BY orders DESC, channel) = 1
),
moves AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS buyers
    FROM (SELECT * FROM main_channels WHERE sale_year = 2025) a
    FULL JOIN (SELECT * FROM main_channels WHERE sale_year = 2026) b USING (buyer)
    GROUP BY 1, 2
)
SELECT *, buyers / sum(buyers) OVER (PARTITION BY channel_a) AS share FROM moves
