-- The silver values of numbered runs' well-covered sensors.
WITH cells AS $silver_cells
SELECT pozo, numero_equipo, ts, sensor, valor FROM $covered_cells WHERE numero_equipo IS NOT NULL
