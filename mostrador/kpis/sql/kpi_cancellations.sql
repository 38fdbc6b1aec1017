WITH marked AS (
    SELECT *, coalesce(lower(trim(status, ' ')) = 'cancelada', false) AS cancelled
    FROM channel_sales
)
SELECT
    month_start,
    channel,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(*) AS orders,
    coalesce(sum(total) FILTER (cancelled), 0)::DECIMAL(28, 2) AS cancelled_sales,
    count(*) FILTER (cancelled) AS cancelled_orders,
    coalesce(sum(total) FILTER (NOT cancelled), 0)::DECIMAL(28, 2) AS net_sales,
    cancelled_orders / orders AS cancellation_rate
FROM marked
GROUP BY 1, 2
