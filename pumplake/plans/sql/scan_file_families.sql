-- What each delivery's name says about it.
SELECT delivery_id, file_name, arrived_at, bronze_table, pozo FROM $delivered_files
