-- The days from each run's last reading of a UTC day to its end; null unless it has ended.
WITH runs AS (
    SELECT pozo, fecha_entrada_operacion AS run_start, min(fecha_salida_operacion) AS run_end FROM equipos GROUP BY ALL
)
SELECT pozo, run_start, timezone('UTC', ts)::DATE AS fecha,
       if(run_end <= TIMESTAMPTZ '2023-09-01 00:00:00+00', (epoch_us(run_end) - epoch_us(max(ts))) / 86400e6, NULL)
       AS days_left
FROM runs JOIN sensor_data USING (pozo)
WHERE run_start <= ts AND (run_end IS NULL OR ts <= run_end)
GROUP BY pozo, run_start, run_end, fecha
