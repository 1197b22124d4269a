-- Each well's overlapping or touching reports merged.
WITH reports AS (
    SELECT *, max(fecha_fin) OVER (
        PARTITION BY pozo ORDER BY epoch_us(fecha_inicio) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM eventos WHERE fecha_inicio < fecha_fin
)
SELECT pozo, episode_start, max(fecha_fin) AS episode_end, count(*) AS reports,
       bool_or(lower(trim(categoria_principal, ' ')) IS NOT DISTINCT FROM 'no programado') AS unplanned
FROM (
    SELECT *, max(fecha_inicio) FILTER (reach IS NULL OR reach < fecha_inicio)
              OVER (PARTITION BY pozo ORDER BY fecha_inicio) AS episode_start
    FROM reports
) GROUP BY ALL
