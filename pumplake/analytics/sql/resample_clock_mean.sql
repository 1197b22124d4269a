-- Means of the finite values per well and 10-minute bucket.
SELECT pozo, to_timestamp(floor(epoch(ts) / 600) * 600) AS bucket_start, count(*) AS row_count,
       avg(caudal) FILTER (isfinite(caudal)) AS caudal,
       avg(corriente) FILTER (isfinite(corriente)) AS corriente,
       avg(frecuencia) FILTER (isfinite(frecuencia)) AS frecuencia,
       avg(presion) FILTER (isfinite(presion)) AS presion,
       avg(presion_descarga) FILTER (isfinite(presion_descarga)) AS presion_descarga,
       avg(temperatura) FILTER (isfinite(temperatura)) AS temperatura,
       avg(vibracion) FILTER (isfinite(vibracion)) AS vibracion,
       avg(voltaje) FILTER (isfinite(voltaje)) AS voltaje
FROM sensor_data WHERE ts IS NOT NULL GROUP BY pozo, bucket_start
