-- Each file name's state across the ledger, bronze and the drop folder.
SELECT file_name, ingestion_timestamp IS NOT NULL AS in_ledger,
       coalesce(stored, 0) AS bronze_rows, coalesce(delivered, 0) AS deliveries,
       CASE WHEN in_ledger THEN if(stored > 0, 'loaded', 'recorded_empty') WHEN stored > 0 THEN 'unrecorded'
            WHEN regexp_full_match(file_name, '(BEC_|Eventos_)?CAMPO-[0-9]+_all\.csv') THEN 'waiting'
            ELSE 'stray' END AS state
FROM ingested_files
FULL JOIN (SELECT source_file AS file_name, count(*) AS stored FROM $bronze_rows GROUP BY ALL) USING (file_name)
FULL JOIN (SELECT file_name, count(*) AS delivered FROM landing_files GROUP BY ALL) USING (file_name)
