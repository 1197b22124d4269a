-- Each file's rows after a reload.
WITH stored AS $bronze_rows, final AS (
    SELECT bronze_table, source_file, 'kept' AS action, dated
    FROM stored ANTI JOIN $reloaded_files USING (bronze_table, source_file)
    UNION ALL
    SELECT bronze_table, source_file,
           if(EXISTS (FROM stored s WHERE s.bronze_table = r.bronze_table AND s.source_file = r.source_file),
              'replaced', 'added'),
           coalesce(ts, fecha_entrada_operacion, fecha_inicio)
    FROM $delivered_records r WHERE newest
)
SELECT bronze_table, source_file, action, count(*) AS row_count, count(dated) AS dated_rows,
       min(dated) AS first_time, max(dated) AS last_time
FROM final GROUP BY ALL
