-- Rows and ledger entries per file after a completed load.
SELECT file_name, coalesce(rows_loaded, stored_rows, 0) AS bronze_rows,
       (rows_loaded IS NOT NULL OR ingestion_timestamp IS NOT NULL)::BIGINT AS ledger_entries,
       rows_loaded IS NOT NULL AS newly_loaded
FROM (SELECT file_name, rows_loaded FROM $bronze_ingest WHERE outcome = 'ingested')
FULL JOIN (SELECT source_file AS file_name, count(*) AS stored_rows FROM $bronze_rows GROUP BY ALL) USING (file_name)
FULL JOIN ingested_files USING (file_name)
