-- Every stored bronze row with its table, its file and its main date.
SELECT 'sensor_data' AS bronze_table, source_file, ts AS dated FROM sensor_data
UNION ALL SELECT 'equipos', source_file, fecha_entrada_operacion FROM equipos
UNION ALL SELECT 'eventos', source_file, fecha_inicio FROM eventos
