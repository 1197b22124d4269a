-- Each bronze sensor value once for every distinct run that covers it.
FROM $raw_cells JOIN (SELECT DISTINCT pozo, numero_equipo, ts FROM $readings_in_run) USING (pozo, ts)
