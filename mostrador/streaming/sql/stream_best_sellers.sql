WITH newest AS (
    SELECT *
    FROM detalle_venta_menudeo_temp
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY fecha_registro DESC, cantidad DESC NULLS LAST, importe DESC NULLS LAST,
            idcatalogo DESC NULLS LAST
    )
),
sold AS (
    SELECT
        idcatalogo,
        count(*) AS line_count,
        coalesce(sum(cantidad), 0)::BIGINT AS units,
        coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
    FROM newest
    WHERE idcatalogo IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, idcatalogo) AS INT) AS product_rank, *
FROM sold
QUALIFY product_rank <= 20
