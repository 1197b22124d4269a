-- The eleven data tests.
WITH readings AS $resample_grid, coverage AS $gold_sensor_coverage, documents AS $gold_document_chunks
SELECT table_name, column_name, test_name, rows_tested, rows_tested - sound AS failures, rows_tested = sound AS passed
FROM (
    SELECT 'lecturas_silver' AS table_name, unnest(['pozo', 'numero_equipo', 'ts']) AS column_name,
           'not_null' AS test_name, count(*) AS rows_tested,
           unnest([count(pozo), count(numero_equipo), count(ts)]) AS sound
    FROM readings
    UNION ALL
    SELECT 'sensor_cobertura_real', unnest(['pozo', 'numero_equipo', 'sensor']), 'not_null', count(*),
           unnest([count(pozo), count(numero_equipo), count(sensor)])
    FROM coverage
    UNION ALL
    SELECT 'document_chunks', unnest(['id', 'pozo', 'numero_equipo', 'fecha']), 'not_null', count(*),
           unnest([count(id), count(pozo), count(numero_equipo), count(fecha)])
    FROM documents
    UNION ALL
    SELECT 'document_chunks', 'id', 'unique', count(*),
           count(*) - (SELECT count(id) FROM (SELECT id FROM documents GROUP BY id HAVING count(*) > 1))
    FROM documents
)
