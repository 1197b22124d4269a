-- Raw readings and non-null values per run and sensor.
SELECT pozo, numero_equipo, sensor, count(*) AS total_rows, count(valor) AS valid_rows,
       count(valor) / count(*) AS valid_share
FROM $run_cells GROUP BY ALL
