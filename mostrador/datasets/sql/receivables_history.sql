WITH sale_months AS (
    SELECT
        id, idcliente_full, total, adeudo, month_start AS sale_month,
        CAST(unnest(generate_series(month_start, DATE '2026-12-31', INTERVAL 1 MONTH)) AS DATE)
            AS ending
    FROM dated_sales
    WHERE sale_day <= DATE '2026-12-31'
),
balances AS (
    SELECT s.*, coalesce(adeudo, 0) + coalesce(sum(p.monto), 0) AS balance
    FROM sale_months s
    LEFT JOIN counted_payments p
        ON p.idventa = s.id AND date_trunc('month', p.fecha_autorizacion) > s.ending
    GROUP BY s.id, idcliente_full, total, adeudo, sale_month, ending
),
closings AS (
    SELECT
        idcliente_full AS idcliente, ending AS month_start,
        CAST(coalesce(sum(total) FILTER (sale_month = ending), 0) AS DECIMAL(28, 2)) AS billed,
        CAST(sum(balance) AS DECIMAL(28, 2)) AS closing,
        count(*) FILTER (balance > 0) AS open_orders
    FROM balances
    GROUP BY ALL
)
SELECT
    idcliente, month_start,
    lag(closing, 1, 0) OVER (PARTITION BY idcliente ORDER BY month_start) AS opening,
    billed, CAST(opening + billed - closing AS DECIMAL(28, 2)) AS settled, closing, open_orders
FROM closings
