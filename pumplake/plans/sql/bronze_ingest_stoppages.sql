-- The records of the new stoppage files.
SELECT source_file, pozo, categoria_principal, categoria_secundaria, fecha_inicio, fecha_fin, comentario
FROM $delivered_records
WHERE bronze_table = 'eventos' AND newest AND NOT known
