SELECT
    channel,
    isodow(fecha_venta)::INT AS iso_weekday,
    hour(fecha_venta)::INT AS hour_of_day,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
    count(*) AS orders,
    count(*) / (SELECT count(*) FROM channel_sales WHERE channel = s.channel) AS order_share
FROM channel_sales s
GROUP BY 1, 2, 3
