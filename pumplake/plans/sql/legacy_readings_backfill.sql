-- The latest version of each usable older reading that bronze lacks.
SELECT m.pozo, ts, id_ingestion, count(*) OVER (PARTITION BY m.pozo, ts) AS versions,
       caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje
FROM $legacy_readings_migrate m JOIN legacy_readings USING (id_ingestion)
WHERE ts IS NOT NULL AND NOT EXISTS (FROM sensor_data s WHERE s.pozo = m.pozo AND s.ts = m.ts)
QUALIFY row_number() OVER (PARTITION BY m.pozo, ts ORDER BY ingestion_timestamp DESC NULLS LAST, id_ingestion DESC) = 1
