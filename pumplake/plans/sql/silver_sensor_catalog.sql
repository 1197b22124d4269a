-- Every sensor of every run with silver readings.
SELECT DISTINCT pozo, numero_equipo, sensor FROM $silver_cells
