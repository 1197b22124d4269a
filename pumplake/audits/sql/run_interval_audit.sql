-- Each run row's state, overlaps and idle time before it.
WITH runs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, epoch_us(fecha_entrada_operacion) AS since,
           coalesce(epoch_us(fecha_salida_operacion), 1::BIGINT << 62) AS until,
           CASE WHEN since IS NULL THEN 'undated' WHEN until < since THEN 'reversed' ELSE 'valid' END AS state
    FROM equipos
), compared AS (
    SELECT a.id, count(*) FILTER (a.id <> b.id
        AND least(a.until, b.until) > greatest(a.since, b.since)) AS overlap_count,
           min(greatest(a.since - b.until, 0)) FILTER (b.since < a.since) // 1000000 AS idle_seconds
    FROM runs a JOIN runs b USING (pozo) WHERE a.state = 'valid' AND b.state = 'valid' GROUP BY a.id
)
SELECT pozo, numero_equipo, fecha_entrada_operacion, fecha_salida_operacion, state, overlap_count, idle_seconds
FROM runs LEFT JOIN compared USING (id)
