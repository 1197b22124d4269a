-- The sensor cells of the new readings files.
SELECT file_name AS source_file, pozo,
       max(instant) FILTER (name = 'timestamp') OVER (PARTITION BY delivery_id, record_number) AS ts,
       name AS sensor, try_cast(cell AS DOUBLE) AS valor
FROM $delivered_cells
WHERE bronze_table = 'sensor_data' AND newest AND NOT known
QUALIFY name <> 'timestamp'
