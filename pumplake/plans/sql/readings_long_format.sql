-- The silver readings with one row per sensor value.
SELECT pozo, numero_equipo, ts, sensor, valor FROM $silver_cells
