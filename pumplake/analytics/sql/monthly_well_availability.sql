-- Each well's timeline, cut wherever anything starts or ends and at month boundaries, summed per month.
WITH bounds AS (
    SELECT pozo, unnest([fecha_entrada_operacion, fecha_salida_operacion, TIMESTAMPTZ '2023-09-01 00:00:00+00'])
        AS since
    FROM equipos
    UNION SELECT pozo, unnest([fecha_inicio, fecha_fin]) FROM eventos
    UNION SELECT pozo, timezone('America/Mexico_City', unnest(generate_series(
        date_trunc('month', timezone('America/Mexico_City', min(fecha_entrada_operacion))),
        TIMESTAMP '2023-08-01', INTERVAL 1 MONTH)))
    FROM equipos GROUP BY pozo
), pieces AS (
    SELECT *, epoch_us(lead(since) OVER (PARTITION BY pozo ORDER BY since)) - epoch_us(since) AS length,
           EXISTS (FROM equipos r WHERE r.pozo = b.pozo AND fecha_entrada_operacion <= since
                   AND coalesce(since < fecha_salida_operacion, true)) AS installed,
           EXISTS (FROM eventos s WHERE s.pozo = b.pozo AND fecha_inicio <= since AND since < fecha_fin) AS stopped
    FROM bounds b WHERE since <= TIMESTAMPTZ '2023-09-01 00:00:00+00'
)
SELECT pozo, date_trunc('month', timezone('America/Mexico_City', since))::DATE AS month_start,
       sum(length) / 3.6e9 AS installed_hours, sum(if(stopped, length, 0)) / 3.6e9 AS stopped_hours,
       (installed_hours - stopped_hours) / installed_hours AS availability
FROM pieces WHERE installed AND length > 0 GROUP BY pozo, month_start
