-- Figures on the finite values per well, UTC hour and sensor.
SELECT pozo, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, sensor,
       count(*) AS value_count, min(valor) AS min_value, max(valor) AS max_value, avg(valor) AS mean_value
FROM $finite_cells GROUP BY ALL
