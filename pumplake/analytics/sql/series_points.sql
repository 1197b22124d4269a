-- Each well's series per sensor: the greatest finite value of each instant.
SELECT pozo, sensor, ts, max(valor) AS valor FROM $finite_cells GROUP BY ALL
