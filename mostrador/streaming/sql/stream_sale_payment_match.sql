SELECT s.id AS idventa, s.fecha_venta, count(p.id) AS matches, min(p.fecha_autorizacion) AS paid_at
FROM dated_sales s
LEFT JOIN pagos_referenciados p
    ON p.idventa = s.id
    AND p.fecha_autorizacion BETWEEN s.fecha_venta AND s.fecha_venta + INTERVAL 7 DAY
GROUP BY 1, 2
