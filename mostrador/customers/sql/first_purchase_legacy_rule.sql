WITH picked AS (
    SELECT
        f.idcliente_full AS idcliente,
        f.sale_day AS primer_compra,
        min(s.id) AS idventa,
        f.id AS paid_idventa,
        min(s.id) <> f.id AS differs
    FROM first_paid_sales f
    JOIN ventas s ON s.idcliente_full = f.idcliente_full AND s.fecha_venta = f.fecha_venta
    GROUP BY f.idcliente_full, f.sale_day, f.id
),
with_payment AS (
    SELECT
        *,
        (SELECT min(fecha_autorizacion)::DATE FROM pagos_referenciados WHERE idventa = s.idventa)
            AS fecha_pago
    FROM picked s
)
SELECT row_number() OVER (ORDER BY fecha_pago DESC NULLS LAST, idcliente) AS row_no, *
FROM with_payment
