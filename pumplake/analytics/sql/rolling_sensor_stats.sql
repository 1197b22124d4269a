-- Means and maxima over the 24 hours up to each instant.
SELECT pozo, ts, count(*) OVER past AS window_rows,
       avg(corriente) FILTER (isfinite(corriente)) OVER past AS corriente_mean,
       max(corriente) FILTER (isfinite(corriente)) OVER past AS corriente_max,
       avg(presion) FILTER (isfinite(presion)) OVER past AS presion_mean,
       max(presion) FILTER (isfinite(presion)) OVER past AS presion_max,
       avg(temperatura) FILTER (isfinite(temperatura)) OVER past AS temperatura_mean,
       max(temperatura) FILTER (isfinite(temperatura)) OVER past AS temperatura_max
FROM sensor_data WHERE ts IS NOT NULL
WINDOW past AS (PARTITION BY pozo ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY pozo, ts) = 1
