WITH by_division AS (
    SELECT
        division,
        month_start,
        count(DISTINCT idventa) AS orders,
        coalesce(sum(importe), 0)::DOUBLE / orders AS avg_ticket
    FROM sale_lines
    GROUP BY 1, 2
),
overall AS (
    SELECT month_start, coalesce(sum(importe), 0)::DOUBLE / count(DISTINCT idventa) AS avg_ticket
    FROM sale_lines
    GROUP BY 1
)
SELECT
    d.*,
    p.avg_ticket AS previous_ticket,
    d.avg_ticket / nullif(p.avg_ticket, 0) AS ticket_ratio,
    d.avg_ticket / nullif(o.avg_ticket, 0) AS ticket_index
FROM by_division d
JOIN overall o ON o.month_start = d.month_start
LEFT JOIN by_division p
    ON p.division IS NOT DISTINCT FROM d.division
    AND p.month_start = d.month_start - INTERVAL 1 MONTH
