-- Sensors that each sound readings file introduces, adds or drops.
WITH files AS (FROM $delivered_files WHERE bronze_table = 'sensor_data' AND pozo IS NOT NULL AND NOT broken),
stored AS (SELECT pozo, sensor, count(valor) > 0 AS has_values FROM $raw_cells GROUP BY ALL)
SELECT delivery_id, sensor, pozo, 'unknown' AS change
FROM (SELECT *, unnest(header) AS sensor FROM files)
WHERE sensor NOT IN (
    'timestamp', 'caudal', 'corriente', 'frecuencia', 'presion', 'presion_descarga', 'temperatura', 'vibracion',
        'voltaje')
UNION ALL
SELECT delivery_id, sensor, pozo, if(has_values, 'dropped', 'added')
FROM files JOIN stored USING (pozo) WHERE has_values <> list_contains(header, sensor)
