-- Each sensor's median on either side of a pump change.
WITH changes AS (
    SELECT pozo, n.fecha_entrada_operacion AS installed_at, max(o.fecha_salida_operacion) AS removed_at
    FROM equipos n JOIN equipos o USING (pozo)
    WHERE o.fecha_entrada_operacion < n.fecha_entrada_operacion
        AND o.fecha_salida_operacion <= n.fecha_entrada_operacion
    GROUP BY ALL
), sides AS (
    SELECT *, epoch_us(removed_at) - epoch_us(ts) BETWEEN 1 AND 86400000000 AS is_before,
           epoch_us(ts) - epoch_us(installed_at) BETWEEN 0 AND 86399999999 AS is_after
    FROM changes JOIN $finite_cells USING (pozo)
)
SELECT pozo, installed_at, sensor, removed_at,
       count(*) FILTER (is_before) AS points_before, median(valor) FILTER (is_before) AS median_before,
       count(*) FILTER (is_after) AS points_after, median(valor) FILTER (is_after) AS median_after
FROM sides GROUP BY ALL HAVING points_before > 0 AND points_after > 0
