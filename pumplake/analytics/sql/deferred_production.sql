-- The volume lost in each episode at the well's median rate before it, ranked over all wells.
WITH flowing AS (
    SELECT pozo, ts, caudal FROM sensor_data WHERE ts IS NOT NULL AND isfinite(caudal) AND caudal > 0
), anchored AS (
    SELECT e.pozo, episode_start, episode_end, unplanned, max(ts) AS rate_ts,
           (epoch_us(episode_end) - epoch_us(episode_start)) / 1e6 AS elapsed
    FROM $stoppage_episodes e LEFT JOIN flowing f ON f.pozo = e.pozo AND ts < episode_start GROUP BY ALL
), rated AS (
    SELECT a.*, median(caudal) AS rate_before
    FROM anchored a LEFT JOIN flowing f ON f.pozo = a.pozo AND ts BETWEEN rate_ts - INTERVAL 24 HOURS AND rate_ts
    GROUP BY ALL
)
SELECT pozo, episode_start, episode_end, unplanned, elapsed / 3600 AS hours, rate_ts, rate_before,
       rate_before * elapsed / 86400 AS deferred_volume,
       if(rate_ts IS NULL, NULL, rank() OVER (ORDER BY rate_before * elapsed DESC NULLS LAST)) AS volume_rank
FROM rated
