-- Whether an unplanned stoppage starts in the six hours after each well-hour with readings.
SELECT *, EXISTS (FROM eventos e WHERE e.pozo = h.pozo AND lower(trim(categoria_principal, ' ')) = 'no programado'
                  AND epoch(fecha_inicio) - epoch(hour_start) >= 3600
                  AND epoch(fecha_inicio) - epoch(hour_start) < 7 * 3600) AS label
FROM (SELECT DISTINCT pozo, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start FROM sensor_data) h
WHERE hour_start IS NOT NULL
