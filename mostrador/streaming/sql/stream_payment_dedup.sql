SELECT
    id,
    idventa,
    referencia,
    monto,
    fecha_autorizacion,
    count(*) OVER (PARTITION BY referencia) AS notices,
    min(fecha_registro) OVER (PARTITION BY referencia) AS first_seen
FROM pagos_referenciados
WHERE referencia IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY referencia ORDER BY id DESC) = 1
UNION ALL
SELECT id, idventa, referencia, monto, fecha_autorizacion, 1, fecha_registro
FROM pagos_referenciados
WHERE referencia IS NULL
