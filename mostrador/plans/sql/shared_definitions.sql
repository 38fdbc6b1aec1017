-- Business terms that the statements of all packages may use.
WITH dated_sales AS (
    SELECT
        *,
        CAST(fecha_venta AS DATE) AS sale_day,
        CAST(date_trunc('month', fecha_venta) AS DATE) AS month_start,
        CAST(year(fecha_venta) AS INT) AS sale_year
    FROM ventas
    WHERE fecha_venta IS NOT NULL
),
channel_sales AS (
    SELECT s.*, coalesce(r.etiqueta, 'distribuidor') AS channel
    FROM dated_sales s
    LEFT JOIN clientes_full c ON c.id = s.idcliente_full
    LEFT JOIN reglas_segmento r ON r.codigo = c.codigo AND r.idsucursal = s.idsucursal
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.prioridad) = 1
),
paid_sales AS (
    SELECT * FROM dated_sales WHERE adeudo = 0 AND idcliente_full IS NOT NULL
),
first_paid_sales AS (
    SELECT *
    FROM paid_sales
    QUALIFY row_number() OVER (PARTITION BY idcliente_full ORDER BY fecha_venta, id) = 1
),
counted_payments AS (
    SELECT *
    FROM pagos_referenciados
    WHERE fecha_autorizacion IS NOT NULL
    QUALIFY referencia IS NULL OR id = max(id) OVER (PARTITION BY idventa, referencia)
),
history_days AS (
    SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) fecha
    FROM dated_sales
),
channel_days AS (
    SELECT c.channel, d.fecha, coalesce(sum(s.total), 0) AS sales, count(s.id) AS orders
    FROM (SELECT DISTINCT channel FROM channel_sales) c
    JOIN history_days d ON true
    LEFT JOIN channel_sales s ON s.channel = c.channel AND s.sale_day = d.fecha
    GROUP BY ALL
),
named_products AS (
    SELECT p.id, p.producto, d.nombre AS division
    FROM catalogo p
    LEFT JOIN listas_maestras d ON d.lista = 'divisiones' AND d.id = p.division
),
sale_lines AS (
    SELECT
        l.*, m.idventa, m.idcliente_full AS id_salon, s.idcliente_full AS idcliente, s.idsucursal,
        s.status, s.channel, s.fecha_venta, s.sale_day, s.month_start, s.sale_year,
        p.producto, p.division
    FROM detalle_venta_menudeo_temp l
    JOIN ventas_menudeo m ON m.id = l.idventa_menudeo
    JOIN channel_sales s ON s.id = m.idventa
    LEFT JOIN named_products p ON p.id = l.idcatalogo
),
posted_line_kinds AS (
    SELECT
        m.idventa,
        coalesce(lower(p.division) IN ('experiencias', 'eventos'), false) AS is_experience
    FROM detalle_venta_menudeo l
    JOIN ventas_menudeo m ON m.id = l.idventa_menudeo
    LEFT JOIN named_products p ON p.id = l.idcatalogo
),
basket_items AS (
    SELECT DISTINCT idventa_menudeo AS basket, idcatalogo AS product
    FROM detalle_venta_menudeo_temp
    WHERE cantidad > 0 AND idventa_menudeo IS NOT NULL AND idcatalogo IS NOT NULL
),
named_customers AS (
    SELECT *, nombre || ' ' || apellidos AS full_name FROM clientes_full
),
named_managers AS (
    SELECT *, nombre || ' ' || apellidos AS full_name FROM responsables
),
typed_terms AS (
    SELECT t.*, l.nombre AS tipo
    FROM configuracion_clientes_full t
    LEFT JOIN listas_maestras l ON l.lista = 'tipos_cliente' AND l.id = t.idtipo
),
non_salon_terms AS (
    SELECT * FROM typed_terms WHERE lower(tipo) <> 'salon'
)
