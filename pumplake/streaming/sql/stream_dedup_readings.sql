-- Each distinct dated reading.
SELECT DISTINCT pozo, ts, caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje
FROM sensor_data WHERE ts IS NOT NULL
