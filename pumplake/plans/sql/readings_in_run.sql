-- Each reading with every run row that covers it.
SELECT pozo, numero_equipo, modelo_bomba, ts,
       (epoch_us(ts) - epoch_us(fecha_entrada_operacion)) // 1000000 AS run_age_seconds,
       caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje
FROM sensor_data JOIN equipos USING (pozo)
WHERE fecha_entrada_operacion <= ts AND (fecha_salida_operacion IS NULL OR ts <= fecha_salida_operacion)
