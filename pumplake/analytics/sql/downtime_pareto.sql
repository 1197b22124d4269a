-- Each month's causes ranked by downtime.
WITH causes AS (
    SELECT date_trunc('month', timezone('America/Mexico_City', fecha_inicio))::DATE AS month_start, cause,
           count(*) AS stoppages, count(DISTINCT pozo) AS wells, sum(epoch_us(fecha_fin) - epoch_us(fecha_inicio))
               AS length
    FROM (
        SELECT DISTINCT pozo, fecha_inicio, fecha_fin,
               coalesce(nullif(lower(trim(categoria_secundaria, ' ')), ''), 'unknown') AS cause
        FROM eventos WHERE fecha_inicio < fecha_fin
    ) GROUP BY ALL
)
SELECT month_start, cause, stoppages, wells, length / 3.6e9 AS downtime_hours,
       (row_number() OVER ranked)::INTEGER AS cause_rank,
       sum(length) OVER ranked / sum(length) OVER (PARTITION BY month_start) AS cumulative_share
FROM causes WINDOW ranked AS (PARTITION BY month_start ORDER BY length DESC, cause)
