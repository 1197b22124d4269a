-- A full rebuild of the silver readings from the reloaded bronze, summarized per run.
WITH new_readings AS $reloaded_readings, new_runs AS $reloaded_runs,
wells AS (SELECT pozo FROM $reloaded_files WHERE bronze_table <> 'eventos')
SELECT pozo, numero_equipo, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(temperatura) FILTER (isfinite(temperatura)) AS temperatura_mean, pozo IN (FROM wells) AS refreshed
FROM (WITH sensor_data AS (FROM new_readings), equipos AS (FROM new_runs) FROM $silver_readings)
GROUP BY pozo, numero_equipo
