-- The silver readings with the earliest stoppage report that covers each.
SELECT * EXCLUDE (since), since IS NOT NULL AS stopped, since AS stopped_since
FROM (
    SELECT *, (SELECT min(fecha_inicio) FROM eventos e
               WHERE e.pozo = r.pozo AND fecha_inicio <= r.ts AND r.ts < fecha_fin) AS since
    FROM $silver_readings r
)
