-- Instants whose distinct rows differ between a file's bronze rows and its newest delivery.
WITH files AS (FROM $reloaded_files WHERE bronze_table = 'sensor_data' AND source_file IN (SELECT source_file
    FROM sensor_data)),
sides AS (
    SELECT source_file, ts, is_new, count(*) AS copies,
           list_sort(list(DISTINCT [caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion,
               voltaje]))
           AS variants
    FROM (
        SELECT *, false AS is_new FROM sensor_data
        UNION ALL BY NAME SELECT *, true AS is_new FROM $delivered_records WHERE newest
    ) SEMI JOIN files USING (source_file)
    WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT source_file, ts,
       CASE WHEN o.copies IS NULL THEN 'added' WHEN n.copies IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.copies, 0) AS old_rows, coalesce(n.copies, 0) AS new_rows
FROM (FROM sides WHERE NOT is_new) o FULL JOIN (FROM sides WHERE is_new) n USING (source_file, ts)
WHERE o.variants IS DISTINCT FROM n.variants
