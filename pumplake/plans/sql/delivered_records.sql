-- Every record of the sound deliveries with a valid name, with the standard columns of all three families.
SELECT delivery_id, file_name AS source_file, arrived_at, bronze_table, pozo, newest, known, record_number,
       max(instant) FILTER (name = 'timestamp') AS ts,
       try_cast(max(cell) FILTER (name = 'caudal') AS DOUBLE) AS caudal,
       try_cast(max(cell) FILTER (name = 'corriente') AS DOUBLE) AS corriente,
       try_cast(max(cell) FILTER (name = 'frecuencia') AS DOUBLE) AS frecuencia,
       try_cast(max(cell) FILTER (name = 'presion') AS DOUBLE) AS presion,
       try_cast(max(cell) FILTER (name = 'presion_descarga') AS DOUBLE) AS presion_descarga,
       try_cast(max(cell) FILTER (name = 'temperatura') AS DOUBLE) AS temperatura,
       try_cast(max(cell) FILTER (name = 'vibracion') AS DOUBLE) AS vibracion,
       try_cast(max(cell) FILTER (name = 'voltaje') AS DOUBLE) AS voltaje,
       try_cast(max(cell) FILTER (name = 'numero_equipo') AS BIGINT) AS numero_equipo,
       max(cell) FILTER (name = 'modelo_bomba') AS modelo_bomba,
       max(cell) FILTER (name = 'marca_bomba') AS marca_bomba,
       max(cell) FILTER (name = 'modelo_motor') AS modelo_motor,
       max(instant) FILTER (name = 'fecha_entrada_operacion') AS fecha_entrada_operacion,
       max(instant) FILTER (name = 'fecha_salida_operacion') AS fecha_salida_operacion,
       max(cell) FILTER (name = 'categoria_principal') AS categoria_principal,
       max(cell) FILTER (name = 'categoria_secundaria') AS categoria_secundaria,
       max(instant) FILTER (name = 'fecha_paro') AS fecha_inicio,
       max(instant) FILTER (name = 'fecha_reinicio') AS fecha_fin,
       max(cell) FILTER (name = 'comentario') AS comentario
FROM $delivered_cells
GROUP BY ALL
