-- Valid values per run and column, without a threshold.
SELECT pozo, numero_equipo, sensor, count(*) AS total_registros, count(valor) AS registros_validos,
       floor(1000 * count(valor) / count(*) + 0.5) / 1000 AS porcentaje_valido
FROM (
    SELECT pozo, numero_equipo, sensor, valor FROM $silver_cells
    UNION ALL SELECT pozo, numero_equipo, 'timestamp', 0 FROM $resample_grid
) GROUP BY pozo, numero_equipo, sensor
