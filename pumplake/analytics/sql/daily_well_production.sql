-- Each well's volume per local day, with every rate held until the next one at most 24 hours later.
WITH rates AS (
    SELECT pozo, ts, avg(caudal) AS rate, lead(ts) OVER (PARTITION BY pozo ORDER BY ts) AS until
    FROM sensor_data WHERE ts IS NOT NULL AND isfinite(caudal) AND caudal >= 0 GROUP BY pozo, ts
), spread AS (
    SELECT *, timezone('America/Mexico_City', ts)::DATE + unnest([0, 1, 2]) AS fecha
    FROM rates WHERE epoch_us(until) - epoch_us(ts) <= 86400e6
), pieces AS (
    SELECT pozo, fecha, rate, (epoch_us(least(until, timezone('America/Mexico_City', (fecha + 1)::TIMESTAMP)))
        - epoch_us(greatest(ts, timezone('America/Mexico_City', fecha::TIMESTAMP)))) / 3600e6 AS held
    FROM spread
)
SELECT pozo, fecha, sum(held) AS covered_hours, sum(if(rate > 0, held, 0)) AS flowing_hours,
       sum(rate * held / 24) AS volume,
       sum(sum(rate * held / 24)) OVER (PARTITION BY pozo ORDER BY fecha) AS cumulative_volume
FROM pieces WHERE held > 0 GROUP BY pozo, fecha
