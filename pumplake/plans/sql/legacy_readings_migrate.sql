-- Each row of the older store with its status and typed reading.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_data) THEN if(json_type(raw_data) = 'OBJECT', raw_data, NULL) END AS payload
    FROM legacy_readings
), judged AS (
    SELECT *, payload::JSON::MAP(VARCHAR, VARCHAR) AS members,
           CASE WHEN pozo IS NULL THEN 'no_well' WHEN payload IS NULL THEN 'bad_json'
                WHEN list_bool_or([NOT regexp_full_match(m.value, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                   FOR m IN map_entries(members) IF m.key <> 'timestamp']) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM objects
), usable AS (
    SELECT id_ingestion, pozo, status, if(status = 'ok', members, NULL) AS m FROM judged
)
SELECT id_ingestion, pozo, status,
       CASE WHEN regexp_full_match(m['timestamp'], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d(:?\d\d)?')
            THEN try_cast(m['timestamp'] AS TIMESTAMPTZ) END AS ts,
       m['caudal']::DOUBLE AS caudal, m['corriente']::DOUBLE AS corriente, m['frecuencia']::DOUBLE AS frecuencia,
       m['presion']::DOUBLE AS presion, m['presion_descarga']::DOUBLE AS presion_descarga,
       m['temperatura']::DOUBLE AS temperatura, m['vibracion']::DOUBLE AS vibracion, m['voltaje']::DOUBLE AS voltaje,
       len([name FOR name IN map_keys(m) IF name NOT IN ('timestamp',
           'caudal', 'corriente', 'frecuencia', 'presion', 'presion_descarga', 'temperatura', 'vibracion', 'voltaje'
       )])::INTEGER AS other_sensors
FROM usable
