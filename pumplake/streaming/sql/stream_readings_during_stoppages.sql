-- The readings during each distinct stoppage.
SELECT pozo, fecha_inicio, fecha_fin, count(*) AS reading_count,
       count(*) FILTER (isfinite(corriente) AND corriente < 1) AS idle_readings,
       count(*) FILTER (isfinite(corriente) AND corriente >= 1) AS running_readings
FROM (SELECT DISTINCT pozo, fecha_inicio, fecha_fin FROM eventos) JOIN sensor_data USING (pozo)
WHERE fecha_inicio <= ts AND ts < fecha_fin GROUP BY ALL
