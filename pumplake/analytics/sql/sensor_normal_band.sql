-- Three-sigma clipping, repeated until nothing more is discarded.
WITH RECURSIVE passes AS (
    SELECT pozo, sensor, count(*) AS value_count, list(valor) AS kept, 0::BIGINT AS previous_count
    FROM $raw_cells WHERE isfinite(valor) AND isfinite(amperes) AND amperes > 0 GROUP BY pozo, sensor
    UNION ALL
    SELECT pozo, sensor, value_count, [v FOR v IN kept IF abs(v - centre) <= 3 * spread + 1e-9], len(kept)
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS spread FROM passes
        WHERE len(kept) <> previous_count)
)
SELECT pozo, sensor, value_count, len(kept) AS kept_count,
       list_min(kept) AS band_low, list_max(kept) AS band_high, list_avg(kept) AS band_mean
FROM passes WHERE len(kept) = previous_count
