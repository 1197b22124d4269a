-- Each stoppage with every run row that contains it.
SELECT pozo, numero_equipo, categoria_principal AS tipo_evento, categoria_secundaria AS descripcion,
       fecha_inicio, fecha_fin, comentario
FROM eventos JOIN equipos USING (pozo)
WHERE fecha_inicio >= fecha_entrada_operacion
    AND (fecha_salida_operacion IS NULL OR fecha_fin <= fecha_salida_operacion)
