-- Instants that a well reported more than once.
WITH conflicts AS (
    SELECT pozo, ts, string_agg(sensor, ',' ORDER BY sensor) AS sensors
    FROM (SELECT pozo, ts, sensor FROM $raw_cells GROUP BY ALL HAVING count(DISTINCT valor) > 1) GROUP BY ALL
)
SELECT pozo, ts, count(*) AS row_count,
       count(DISTINCT [caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje])
           AS variants,
       coalesce(any_value(sensors), '') AS conflicting_sensors
FROM sensor_data LEFT JOIN conflicts USING (pozo, ts)
WHERE ts IS NOT NULL GROUP BY pozo, ts HAVING count(*) > 1
