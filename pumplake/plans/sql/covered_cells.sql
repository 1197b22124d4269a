-- The caller's cells(pozo, numero_equipo, ts, sensor, valor) of well-covered sensors, with their local day.
SELECT pozo, numero_equipo, ts, sensor, valor, timezone('America/Mexico_City', ts)::DATE AS fecha
FROM cells
WINDOW run AS (PARTITION BY pozo, numero_equipo, sensor)
QUALIFY 2000 * count(valor) OVER run >= 1799 * count(*) OVER run
