-- The records of the new runs files.
SELECT source_file, pozo, numero_equipo, modelo_bomba, marca_bomba, modelo_motor,
       fecha_entrada_operacion, fecha_salida_operacion
FROM $delivered_records
WHERE bronze_table = 'equipos' AND newest AND NOT known
