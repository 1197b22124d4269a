-- Each run row with its status.
SELECT pozo, numero_equipo, modelo_bomba, marca_bomba, modelo_motor, fecha_entrada_operacion, fecha_salida_operacion,
       if(fecha_salida_operacion <= TIMESTAMPTZ '2023-09-01 00:00:00+00', 'inactivo', 'activo') AS estado_equipo
FROM equipos
