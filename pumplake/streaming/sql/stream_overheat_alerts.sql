-- Episodes of at least three hot instants, each less than 30 minutes after the one before.
WITH hot AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY pozo ORDER BY ts)) >= 1800000000 AS opens
    FROM $series_points WHERE sensor = 'temperatura' AND valor > 130
)
SELECT pozo, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS instants, max(valor) AS peak_temperatura
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pozo ORDER BY ts) AS episode FROM hot)
GROUP BY pozo, episode HAVING count(*) >= 3
