WITH terms AS (
    SELECT *
    FROM configuracion_clientes_full
    QUALIFY row_number() OVER (PARTITION BY idcliente, idsucursal ORDER BY id) = 1
),
assigned AS (
    SELECT
        s.*,
        unnest(['director', 'ejecutivo', 'coordinador']) AS rol,
        unnest([iddirector, idejecutivo, idcoordinador]) AS named_id
    FROM dated_sales s
    LEFT JOIN terms t ON t.idcliente = s.idcliente_full AND t.idsucursal = s.idsucursal
),
portfolios AS (
    SELECT
        a.rol,
        sale_year,
        m.id AS manager_id,
        m.full_name AS manager_name,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS sales,
        count(*) AS orders,
        count(DISTINCT idcliente_full) AS customers
    FROM assigned a
    LEFT JOIN named_managers m ON m.rol = a.rol AND m.id = a.named_id
    GROUP BY 1, 2, 3, 4
)
SELECT
    *,
    CASE WHEN manager_id IS NOT NULL THEN (
        SELECT CAST(1 + count(o.manager_id) AS INT)
        FROM portfolios o
        WHERE o.rol = p.rol AND o.sale_year = p.sale_year AND o.sales > p.sales
    ) END AS sales_rank
FROM portfolios p
