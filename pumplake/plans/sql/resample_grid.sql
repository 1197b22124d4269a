-- Each run's on-grid readings, and a row of nulls for each empty grid point.
WITH pairs AS $readings_in_run, grid AS (
    SELECT pozo, numero_equipo, unnest(generate_series(epoch_us(min(ts)), epoch_us(max(ts)), 600000000)) AS micros
    FROM pairs GROUP BY pozo, numero_equipo HAVING count(*) >= 2
)
SELECT g.pozo, g.numero_equipo, make_timestamptz(micros) AS ts,
       caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje
FROM grid g LEFT JOIN pairs p
  ON p.pozo = g.pozo AND p.numero_equipo IS NOT DISTINCT FROM g.numero_equipo AND epoch_us(p.ts) = g.micros
