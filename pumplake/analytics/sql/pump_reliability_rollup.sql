-- Exposure and unplanned episodes per model, per brand and for the fleet.
WITH episodes AS $stoppage_episodes, exposures AS (
    SELECT pozo, coalesce(nullif(lower(trim(marca_bomba, ' ')), ''), 'unknown') AS brand,
           coalesce(nullif(lower(trim(modelo_bomba, ' ')), ''), 'unknown') AS model,
           greatest(fecha_entrada_operacion, (SELECT min(episode_start) FROM episodes)) AS since,
           least(fecha_salida_operacion, TIMESTAMPTZ '2023-09-01 00:00:00+00') AS until
    FROM equipos WHERE fecha_entrada_operacion IS NOT NULL
), counted AS (
    SELECT *, (SELECT list(epoch_us(episode_end) - epoch_us(episode_start)) FROM episodes e
               WHERE e.pozo = x.pozo AND unplanned AND since <= episode_start AND episode_start < until) AS lengths
    FROM exposures x WHERE since < until
)
SELECT ['model', 'brand', NULL, 'fleet'][grouping(brand, model) + 1] AS level, brand, model, count(*) AS runs,
       sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS exposure_hours, coalesce(sum(len(lengths)), 0)::BIGINT
           AS failures,
       exposure_hours / nullif(failures, 0) AS mtbf_hours, sum(list_sum(lengths)) / 3.6e9 / failures AS mttr_hours
FROM counted GROUP BY ROLLUP (brand, model)
