-- The outcome of each delivery in a daily load.
SELECT delivery_id, file_name, bronze_table, pozo,
       CASE WHEN bronze_table IS NULL THEN 'ignored' WHEN NOT newest THEN 'superseded' WHEN pozo IS NULL THEN 'bad_name'
            WHEN known THEN 'known' WHEN broken THEN 'broken' ELSE 'ingested' END AS outcome,
       if(outcome = 'ingested', len(records), 0) AS rows_loaded
FROM $delivered_files
