-- Each new name's first sound delivery.
SELECT file_name, delivery_id, bronze_table, pozo, len(records) AS rows_loaded, coalesce(undated, 0) AS undated_rows
FROM $delivered_files LEFT JOIN (
    SELECT delivery_id, count(*) AS undated FROM $delivered_records
    WHERE coalesce(ts, fecha_entrada_operacion, fecha_inicio) IS NULL GROUP BY ALL
) USING (delivery_id)
WHERE pozo IS NOT NULL AND NOT broken AND NOT known
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) = 1
