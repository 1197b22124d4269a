-- Figures on the finite silver values per run, local day and well-covered sensor.
WITH cells AS $silver_cells
SELECT pozo, numero_equipo, fecha, sensor, count(*) AS value_count, min(valor) AS min_value, max(valor) AS max_value,
       avg(valor) AS mean_value, median(valor) AS median_value
FROM $covered_cells WHERE isfinite(valor) GROUP BY ALL
