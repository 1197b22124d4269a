-- The exact number of wells that report each sensor per local day and over the trailing 30 days.
WITH reports AS (
    SELECT timezone('America/Mexico_City', ts)::DATE AS fecha, sensor, pozo, count(*) AS reported
    FROM $finite_cells GROUP BY ALL
), days AS (
    SELECT fecha, sensor, sum(reported)::BIGINT AS value_count, count(*) AS wells_day FROM reports GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT pozo) FROM reports r
           WHERE r.sensor = days.sensor AND r.fecha BETWEEN days.fecha - 29 AND days.fecha) AS wells_30d
FROM days
