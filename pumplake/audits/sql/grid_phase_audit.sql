-- Each run's grid phase against its most frequent phase.
WITH phases AS (
    SELECT pozo, numero_equipo, ((floor(epoch(ts))::BIGINT % 600 + 600) % 600)::INTEGER AS phase,
           count(DISTINCT ts) AS hits, min(ts) = min(min(ts)) OVER (PARTITION BY pozo, numero_equipo) AS is_grid
    FROM $readings_by_run GROUP BY pozo, numero_equipo, phase
)
SELECT pozo, numero_equipo, sum(hits)::BIGINT AS instants, max(phase) FILTER (is_grid) AS grid_phase,
       max(hits) FILTER (is_grid) AS on_grid, first(phase ORDER BY hits DESC, is_grid DESC, phase) AS best_phase,
       max(hits) AS on_best
FROM phases GROUP BY ALL
