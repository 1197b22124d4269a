-- Key values that are repeated or have a null part.
SELECT table_name, file_name, pozo, numero_equipo, ts, sensor, count(*) AS row_count,
       if(table_name = 'ingested_files', file_name IS NULL, numero_equipo IS NULL) AS has_null
FROM (
    SELECT 'ingested_files' AS table_name, file_name FROM ingested_files
    UNION ALL BY NAME SELECT 'lecturas_silver' AS table_name, pozo, numero_equipo, ts FROM $resample_grid
    UNION ALL BY NAME SELECT 'sensor_coverage_silver' AS table_name, * FROM $silver_sensor_catalog
    UNION ALL BY NAME SELECT 'equipos_silver' AS table_name, pozo, numero_equipo FROM equipos
) GROUP BY ALL HAVING row_count > 1 OR has_null
