-- Each sensor in the 24 hours before each stop.
SELECT pozo, fecha_inicio, sensor, count(*) AS points, avg(valor) AS mean_value, max(ts) AS latest_ts,
       last(valor ORDER BY ts, valor) AS latest_value
FROM (SELECT DISTINCT pozo, fecha_inicio FROM eventos) JOIN $finite_cells USING (pozo)
WHERE epoch_us(fecha_inicio) - epoch_us(ts) BETWEEN 1 AND 86400000000 GROUP BY ALL
