-- Each month's ten wells with the most unplanned downtime.
WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', timezone('America/Mexico_City', episode_start)),
                                     timezone('America/Mexico_City', episode_end), INTERVAL 1 MONTH)) AS midnight
    FROM $stoppage_episodes WHERE unplanned
), pieces AS (
    SELECT pozo, midnight::DATE AS month_start,
           epoch_us(least(episode_end, timezone('America/Mexico_City', midnight + INTERVAL 1 MONTH)))
           - epoch_us(greatest(episode_start, timezone('America/Mexico_City', midnight))) AS length
    FROM months
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY sum(length) DESC, count(*) DESC, pozo))::INTEGER
           AS well_rank,
       pozo, sum(length) / 3.6e9 AS downtime_hours, count(*) AS episodes
FROM pieces WHERE length > 0 GROUP BY month_start, pozo QUALIFY well_rank <= 10
