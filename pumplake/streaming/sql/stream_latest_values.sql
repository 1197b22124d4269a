-- Each well's last finite value per sensor.
SELECT pozo, sensor, max(ts) AS latest_ts, arg_max(valor, ts) AS latest_value,
       max(ts) < TIMESTAMPTZ '2023-08-25 00:00:00+00' AS stale
FROM $series_points GROUP BY ALL
