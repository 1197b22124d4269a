-- The documents made from the drop folder alone. A reading's values are a list, as its sensors are not fixed.
WITH loaded AS (FROM $delivered_cells WHERE newest AND bronze_table = 'sensor_data'),
names AS (SELECT list(DISTINCT name ORDER BY name) AS sensors FROM loaded WHERE name <> 'timestamp'),
readings AS (
    SELECT pozo, ts, sensors, [try_cast(by_name[name] AS DOUBLE) FOR name IN sensors] AS measurements
    FROM names, (
        SELECT pozo, max(instant) FILTER (name = 'timestamp') AS ts, map_from_entries(list((name, cell))) AS by_name
        FROM loaded GROUP BY pozo, delivery_id, record_number
    )
), pairs AS (
    SELECT readings.*, numero_equipo
    FROM readings JOIN $delivered_records runs USING (pozo)
    WHERE newest AND bronze_table = 'equipos' AND fecha_entrada_operacion <= readings.ts
      AND (fecha_salida_operacion IS NULL OR readings.ts <= fecha_salida_operacion)
), grid AS (
    SELECT pozo, numero_equipo, sensors,
           unnest(generate_series(epoch_us(min(ts)), epoch_us(max(ts)), 600000000)) AS micros
    FROM pairs GROUP BY pozo, numero_equipo, sensors HAVING count(*) >= 2
), grid_cells AS (
    SELECT pozo, numero_equipo, ts, pos, unnest(sensors) AS sensor, unnest(measurements) AS measured
    FROM (
        SELECT g.pozo, g.numero_equipo, make_timestamptz(micros) AS ts, g.sensors, measurements,
               row_number() OVER (PARTITION BY g.pozo, g.numero_equipo
                                  ORDER BY micros, [(v IS NOT NULL, v) FOR v IN measurements]) AS pos
        FROM grid g LEFT JOIN pairs p
          ON p.pozo = g.pozo AND p.numero_equipo IS NOT DISTINCT FROM g.numero_equipo AND epoch_us(p.ts) = g.micros
    )
), cells AS $interpolated_cells
SELECT id, pozo, numero_equipo, fecha, len(string_split(content, chr(10))) AS line_count, content
FROM $documents_of_cells
