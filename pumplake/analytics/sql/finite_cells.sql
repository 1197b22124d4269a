-- The finite sensor values of the dated bronze readings.
FROM $raw_cells WHERE ts IS NOT NULL AND isfinite(valor)
