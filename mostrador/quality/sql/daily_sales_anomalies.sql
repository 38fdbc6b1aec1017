SELECT
    d.channel,
    d.fecha,
    d.sales::DECIMAL(28, 2) AS sales,
    avg(h.sales)::DOUBLE AS expected,
    CASE WHEN min(h.sales) < max(h.sales) THEN (d.sales - expected) / stddev_samp(h.sales) END
        AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM channel_days d
JOIN channel_days h
    ON h.channel = d.channel
    AND isodow(h.fecha) = isodow(d.fecha)
    AND h.fecha BETWEEN d.fecha - 56 AND d.fecha - 7
WHERE d.fecha >= (SELECT min(sale_day) + 56 FROM dated_sales)
GROUP BY d.channel, d.fecha, d.sales
