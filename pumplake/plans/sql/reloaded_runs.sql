-- The bronze runs after a reload.
SELECT pozo, numero_equipo, modelo_bomba, fecha_entrada_operacion, fecha_salida_operacion
FROM equipos ANTI JOIN $reloaded_files USING (source_file)
UNION ALL
SELECT pozo, numero_equipo, modelo_bomba, fecha_entrada_operacion, fecha_salida_operacion
FROM $delivered_records WHERE newest AND bronze_table = 'equipos'
