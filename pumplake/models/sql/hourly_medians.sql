-- The median finite value per well, UTC hour and sensor.
SELECT pozo, sensor, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, median(valor) AS level
FROM $finite_cells GROUP BY ALL
