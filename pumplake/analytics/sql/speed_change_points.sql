-- Binary segmentation of each well's hourly median frequency. A point's segment is named by its first hour.
WITH RECURSIVE passes AS (
    SELECT pozo, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, median(frecuencia) AS speed,
           min(hour_start) OVER (PARTITION BY pozo) AS segment, false AS is_final
    FROM sensor_data WHERE ts IS NOT NULL AND isfinite(frecuencia) AND frecuencia > 0 GROUP BY pozo, hour_start
    UNION ALL
    SELECT pozo, hour_start, speed, if(hour_start >= cut, cut, segment), cut IS NULL
    FROM (
        SELECT *, min(hour_start) FILTER (best > 2 + 1e-9 AND gain >= best - 1e-9)
            OVER (PARTITION BY pozo, segment) AS cut
        FROM (
            SELECT *, if(least(before, after) >= 3, before * after / (before + after) * shift * shift, NULL) AS gain,
                   max(gain) OVER (PARTITION BY pozo, segment) AS best
            FROM (
                SELECT *, count(*) OVER head AS before, count(*) OVER tail AS after,
                       avg(speed) OVER head - avg(speed) OVER tail AS shift
                FROM passes WHERE NOT is_final
                WINDOW series AS (PARTITION BY pozo, segment ORDER BY hour_start),
                       head AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       tail AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            )
        )
    )
)
SELECT pozo, segment AS first_hour, max(hour_start) AS last_hour, count(*) AS hours, avg(speed) AS mean_frecuencia
FROM passes WHERE is_final GROUP BY ALL
