-- Missing values, range and spread per well and sensor.
SELECT pozo, sensor, count(*) - count(valor) AS null_count, count(valor) - count(usable) AS nonfinite_count,
       count(usable) AS finite_count, min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value,
       stddev_samp(usable) AS stddev_value
FROM (SELECT *, if(isfinite(valor), valor, NULL) AS usable FROM $raw_cells) GROUP BY ALL
