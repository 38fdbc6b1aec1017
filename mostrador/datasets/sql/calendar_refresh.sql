SELECT
    fecha, anio_comercial, trimestre_comercial, mes_comercial, semana_comercial, dia_habil, campania
FROM calendario_comercial
