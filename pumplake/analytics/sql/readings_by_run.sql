-- Each bronze reading once for every distinct run that covers it.
FROM sensor_data JOIN (SELECT DISTINCT pozo, numero_equipo, ts FROM $readings_in_run) USING (pozo, ts)
