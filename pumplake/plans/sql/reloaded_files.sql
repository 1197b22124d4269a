-- The deliveries that a reload takes, whether or not the ledger knows them.
SELECT file_name AS source_file, bronze_table, pozo FROM $delivered_files
WHERE newest AND pozo IS NOT NULL AND NOT broken
