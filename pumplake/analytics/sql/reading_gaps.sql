-- Silences of more than 30 minutes inside each run.
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       EXISTS (FROM eventos e WHERE e.pozo = g.pozo AND fecha_inicio < fecha_fin
               AND fecha_inicio < gap_end AND fecha_fin > gap_start) AS during_stoppage
FROM (
    SELECT pozo, numero_equipo, lag(ts) OVER (PARTITION BY pozo, numero_equipo ORDER BY ts) AS gap_start, ts AS gap_end
    FROM $readings_in_run
) g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
