-- Rows and runs per silver table and well.
SELECT silver_table, pozo, count(*) AS row_count, count(DISTINCT [numero_equipo]) AS run_count
FROM (
    SELECT 'lecturas_silver' AS silver_table, pozo, numero_equipo FROM $resample_grid
    UNION ALL SELECT 'sensor_coverage_silver', pozo, numero_equipo FROM $silver_sensor_catalog
    UNION ALL SELECT 'equipos_silver', pozo, numero_equipo FROM equipos
    UNION ALL SELECT 'eventos_silver', pozo, numero_equipo FROM $silver_stoppages
) GROUP BY ALL
UNION ALL SELECT 'pozos_silver', pozo, 1, cantidad_equipos FROM $silver_wells
