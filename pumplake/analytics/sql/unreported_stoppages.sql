-- Idle spells of at least 30 minutes that no report touches.
WITH points AS (
    SELECT *, coalesce(lag(valor) OVER series < 1 AND epoch_us(ts) - epoch_us(lag(ts) OVER series) <= 1800000000, false)
              AS continues
    FROM $series_points WHERE sensor = 'corriente' WINDOW series AS (PARTITION BY pozo ORDER BY ts)
), spells AS (
    SELECT pozo, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY pozo ORDER BY ts) AS spell FROM points
        WHERE valor < 1)
    GROUP BY pozo, spell
)
FROM spells s
WHERE epoch_us(last_ts) - epoch_us(first_ts) >= 1800000000 AND NOT EXISTS (
    FROM eventos e WHERE e.pozo = s.pozo AND fecha_inicio <= fecha_fin AND fecha_inicio <= last_ts
        AND fecha_fin >= first_ts)
