-- The bronze readings after a reload, with the standard sensors.
SELECT pozo, ts, caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje
FROM sensor_data ANTI JOIN $reloaded_files USING (source_file)
UNION ALL
SELECT pozo, ts, caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje
FROM $delivered_records WHERE newest AND bronze_table = 'sensor_data'
