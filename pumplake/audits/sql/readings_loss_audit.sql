-- Each well's readings by the first rule that loses them.
WITH pairs AS (
    SELECT pozo, ts, count(*) OVER run >= 2 AS in_series,
           (epoch_us(ts) - epoch_us(min(ts) OVER run)) % 600000000 = 0 AS on_grid
    FROM $readings_in_run WINDOW run AS (PARTITION BY pozo, numero_equipo)
), instants AS (
    SELECT pozo, ts, bool_or(in_series) AS has_series, bool_or(in_series AND on_grid) AS is_kept FROM pairs GROUP BY ALL
)
SELECT pozo, count(*) AS total_rows, count(*) FILTER (s.ts IS NULL) AS undated,
       count(s.ts) FILTER (has_series IS NULL) AS outside_runs, count(*) FILTER (NOT has_series) AS short_run,
       count(*) FILTER (has_series AND NOT is_kept) AS off_grid, count(*) FILTER (is_kept) AS kept
FROM sensor_data s LEFT JOIN instants USING (pozo, ts) GROUP BY pozo
