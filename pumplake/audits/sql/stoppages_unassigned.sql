-- Stoppages that no run contains, with the reason.
SELECT pozo, categoria_principal, categoria_secundaria, fecha_inicio, fecha_fin,
       CASE WHEN fecha_inicio IS NULL THEN 'no_start'
            WHEN pozo NOT IN (SELECT pozo FROM equipos) THEN 'no_runs'
            WHEN NOT EXISTS (FROM equipos r WHERE r.pozo = s.pozo AND fecha_entrada_operacion <= fecha_inicio
                             AND coalesce(fecha_salida_operacion >= fecha_inicio, true)) THEN 'outside_runs'
            WHEN fecha_fin IS NULL THEN 'unfinished' ELSE 'outlasts_run' END AS reason
FROM eventos s
WHERE NOT EXISTS (FROM equipos r WHERE r.pozo = s.pozo AND fecha_inicio >= fecha_entrada_operacion
                  AND (fecha_salida_operacion IS NULL OR fecha_fin <= fecha_salida_operacion))
