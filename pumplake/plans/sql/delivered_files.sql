-- Each delivery with what its name says, its cells, and whether it is broken, the newest of its name, or known.
WITH texts AS (
    SELECT delivery_id, file_name, arrived_at,
           CASE WHEN regexp_full_match(file_name, 'CAMPO-[^/]*_all\.csv') THEN 'sensor_data'
                WHEN regexp_full_match(file_name, 'BEC_CAMPO-[^/]*_all\.csv') THEN 'equipos'
                WHEN regexp_full_match(file_name, 'Eventos_CAMPO-[^/]*_all\.csv') THEN 'eventos' END AS bronze_table,
           nullif(regexp_extract(file_name, '\A(?:BEC_|Eventos_)?CAMPO-([0-9]+)_all\.csv\z', 1), '') AS pozo,
           row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) = 1 AS newest,
           file_name IN (SELECT file_name FROM ingested_files) AS known,
           ltrim(csv_text, chr(65279)) AS body
    FROM landing_files
), split AS (
    SELECT * EXCLUDE (body),
           (length(body) - length(replace(body, '"', ''))) % 2 = 1 AS open_quote,
           [[CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
             FOR cell IN regexp_extract_all(rtrim(line, chr(13)) || ',', '((?:[^",]|"[^"]*")*),', 1)]
            FOR line IN regexp_extract_all(body, '(?:[^"\n]|"[^"]*")+') IF line <> chr(13)] AS lines
    FROM texts
), files AS (
    SELECT * EXCLUDE (lines), lines[1] AS header, lines[2:] AS records,
           CASE bronze_table WHEN 'sensor_data' THEN ['timestamp']
                             WHEN 'equipos' THEN ['fecha_entrada_operacion', 'fecha_salida_operacion']
                             ELSE ['fecha_paro', 'fecha_reinicio'] END AS date_columns
    FROM split
), cells AS (
    SELECT delivery_id, bronze_table, unnest(header) AS name, unnest(record) AS cell
    FROM (SELECT delivery_id, bronze_table, header, unnest(records) AS record FROM files)
), faulty AS (
    SELECT delivery_id FROM cells
    WHERE name IS NULL
       OR bronze_table = 'sensor_data' AND name <> 'timestamp'
          AND NOT regexp_full_match(cell, '|NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       OR bronze_table = 'equipos' AND name = 'numero_equipo' AND NOT regexp_full_match(cell, '|[+-]?[0-9]+')
)
SELECT *, open_quote OR header IS NULL OR list_unique(header) < len(header) OR NOT list_has_all(header, date_columns)
          OR delivery_id IN (SELECT delivery_id FROM faulty) AS broken
FROM files
