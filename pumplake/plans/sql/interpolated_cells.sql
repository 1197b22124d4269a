-- Linear interpolation by position over the caller's grid_cells(pozo, numero_equipo, ts, pos, sensor, measured).
SELECT pozo, numero_equipo, ts, pos, sensor, measured,
       coalesce(measured, v0 + (pos - i0) * ((v1 - v0) / (i1 - i0))) AS valor
FROM (
    SELECT *, lag(measured IGNORE NULLS) OVER series AS v0, lead(measured IGNORE NULLS) OVER series AS v1,
           lag(if(measured IS NULL, NULL, pos) IGNORE NULLS) OVER series AS i0,
           lead(if(measured IS NULL, NULL, pos) IGNORE NULLS) OVER series AS i1
    FROM grid_cells
    WINDOW series AS (PARTITION BY pozo, numero_equipo, sensor ORDER BY pos)
)
