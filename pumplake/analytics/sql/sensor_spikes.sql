-- Points far from the median of the eleven around them.
SELECT pozo, sensor, ts, valor, ranked[6] AS window_median,
       list_sort([abs(v - ranked[6]) FOR v IN ranked])[6] AS window_mad
FROM (
    SELECT *, list_sort(list(valor) OVER (
        PARTITION BY pozo, sensor ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS ranked
    FROM $series_points
) WHERE len(ranked) = 11 AND window_mad > 0 AND abs(valor - window_median) > 6 * 1.4826 * window_mad
