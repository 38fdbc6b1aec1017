WITH delays AS (
    SELECT
        *,
        (SELECT min(fecha_autorizacion)::DATE FROM pagos_referenciados WHERE idventa = s.id)
            - sale_day AS delay
    FROM channel_sales s
)
SELECT
    month_start,
    channel,
    count(*) AS orders,
    count(delay) AS authorised,
    count(*) FILTER (delay < 0) AS prepaid,
    avg(delay) AS mean_delay_days,
    list(delay ORDER BY delay NULLS LAST)[(authorised + 1) // 2]::INT AS p50_delay_days,
    list(delay ORDER BY delay NULLS LAST)[(9 * authorised + 9) // 10]::INT AS p90_delay_days
FROM delays
GROUP BY 1, 2
