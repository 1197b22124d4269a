-- The newest delivery of each valid name that the ledger does not know.
SELECT delivery_id, file_name, bronze_table, pozo, arrived_at
FROM $delivered_files
WHERE newest AND pozo IS NOT NULL AND NOT known
