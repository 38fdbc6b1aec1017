WITH days AS (
    SELECT d.*, c.campania FROM channel_days d LEFT JOIN calendario_comercial c USING (fecha)
),
starts AS (
    SELECT *
    FROM days
    QUALIFY campania IS DISTINCT FROM lag(campania) OVER (PARTITION BY channel ORDER BY fecha)
),
campaign_days AS (
    SELECT
        *,
        (SELECT max(fecha) FROM starts WHERE fecha <= d.fecha) AS first_day,
        (
            SELECT avg(sales)
            FROM days
            WHERE channel = d.channel AND campania IS NULL AND d.fecha - fecha IN (7, 14, 21, 28)
        ) AS expected
    FROM days d
    WHERE campania IS NOT NULL
),
campaigns AS (
    SELECT
        campania,
        channel,
        first_day,
        max(fecha) AS last_day,
        sum(sales)::DECIMAL(28, 2) AS sales,
        sum(orders)::BIGINT AS orders,
        CASE WHEN count(expected) = count(*) THEN sum(expected) END AS baseline
    FROM campaign_days
    GROUP BY 1, 2, 3
)
SELECT *, (sales - baseline) / nullif(baseline, 0) AS uplift FROM campaigns
