-- Streaks of at least twelve equal, non-zero points.
SELECT pozo, sensor, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points, valor
FROM (
    SELECT *, row_number() OVER (PARTITION BY pozo, sensor ORDER BY ts)
              - row_number() OVER (PARTITION BY pozo, sensor, valor ORDER BY ts) AS streak
    FROM $series_points
) WHERE valor <> 0 GROUP BY pozo, sensor, valor, streak HAVING count(*) >= 12
