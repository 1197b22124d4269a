-- The documents before and after a reload, compared by id.
WITH new_readings AS $reloaded_readings, new_runs AS $reloaded_runs, earlier AS $gold_document_chunks,
later AS (WITH sensor_data AS (FROM new_readings), equipos AS (FROM new_runs) FROM $gold_document_chunks)
SELECT id, pozo, numero_equipo, fecha,
       CASE WHEN earlier.content IS NULL THEN 'insert' WHEN later.content IS NULL THEN 'delete'
            WHEN earlier.content <> later.content THEN 'update' ELSE 'keep' END AS action,
       len(string_split(earlier.content, chr(10))) AS old_lines, len(string_split(later.content, chr(10))) AS new_lines
FROM earlier FULL JOIN later USING (id, pozo, numero_equipo, fecha)
