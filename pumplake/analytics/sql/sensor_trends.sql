-- Each sensor's least-squares slope over a run, while the pump turns.
SELECT pozo, numero_equipo, sensor, count(*) AS points, avg(valor) AS mean_value,
       regr_slope(valor, elapsed) * 86400e6 AS slope_per_day
FROM (SELECT *, epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY pozo, numero_equipo) AS elapsed FROM $run_cells)
WHERE isfinite(valor) AND isfinite(amperes) AND amperes > 0
GROUP BY ALL HAVING count(DISTINCT ts) >= 2
