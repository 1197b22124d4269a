-- Values at the multiples of ten minutes, interpolated over at most an hour.
WITH segments AS (
    SELECT *, lead(t0) OVER series AS t1, lead(v0) OVER series AS v1
    FROM (SELECT pozo, sensor, epoch_us(ts) AS t0, avg(valor) AS v0 FROM $finite_cells GROUP BY ALL)
    WINDOW series AS (PARTITION BY pozo, sensor ORDER BY t0)
), ticks AS (
    SELECT *, unnest(range(ceil(t0 / 600000000)::BIGINT * 600000000, if(t1 - t0 <= 3600000000, t1, t0 + 1),
        600000000)) AS t
    FROM segments
)
PIVOT (SELECT pozo, sensor, make_timestamptz(t) AS ts, if(t = t0, v0, v0 + (v1 - v0) * (t - t0) / (t1 - t0)) AS v
    FROM ticks)
ON sensor IN ('caudal', 'corriente', 'frecuencia', 'presion', 'presion_descarga', 'temperatura', 'vibracion', 'voltaje')
USING any_value(v) GROUP BY pozo, ts
