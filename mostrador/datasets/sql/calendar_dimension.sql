SELECT
    d.fecha,
    CAST(year(d.fecha) AS INT) AS cal_year,
    CAST(quarter(d.fecha) AS INT) AS cal_quarter,
    CAST(month(d.fecha) AS INT) AS cal_month,
    CAST(isoyear(d.fecha) AS INT) AS iso_year,
    CAST(week(d.fecha) AS INT) AS iso_week,
    CAST(isodow(d.fecha) AS INT) AS iso_weekday,
    d.fecha IN (SELECT fecha FROM calendario_comercial) AS in_commercial_calendar,
    (SELECT count(*) FROM dated_sales s WHERE s.sale_day = d.fecha) AS orders
FROM history_days d
