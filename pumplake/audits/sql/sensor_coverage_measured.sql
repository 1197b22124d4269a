-- Measured, interpolated and missing silver values per run and sensor.
WITH stretches AS (
    SELECT *, count(measured) OVER (PARTITION BY pozo, numero_equipo, sensor ORDER BY pos) AS stretch FROM $silver_cells
), fills AS (
    SELECT *, count(valor) FILTER (measured IS NULL) OVER (PARTITION BY pozo, numero_equipo, sensor, stretch) AS filled
    FROM stretches
)
SELECT pozo, numero_equipo, sensor, count(*) AS total_rows, count(fills.measured) AS measured,
       count(valor) - count(fills.measured) AS interpolated, count(*) - count(valor) AS missing,
       max(filled) AS longest_fill, count(fills.measured) / count(*) AS measured_share
FROM fills GROUP BY pozo, numero_equipo, sensor
