-- Every cell of the sound deliveries with a valid name, and the instant that it spells, if any.
WITH records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM $delivered_files WHERE pozo IS NOT NULL AND NOT broken
), cells AS (
    SELECT delivery_id, file_name, arrived_at, bronze_table, pozo, newest, known, record_number,
           unnest(header) AS name, unnest(record) AS text
    FROM records
)
SELECT * EXCLUDE (text), nullif(text, '') AS cell,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d(:?\d\d)?')
             AND (bronze_table <> 'sensor_data' OR text NOT LIKE '%T%')
            THEN try_cast(text AS TIMESTAMPTZ) END AS instant
FROM cells
