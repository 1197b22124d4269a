-- Empty and malformed cells per sound delivery and date column.
SELECT f.delivery_id, column_name, f.file_name, count(record_number) AS record_count,
       count(record_number) - count(cell) AS empty_cells, count(cell) - count(instant) AS bad_cells,
       arg_min(cell, record_number) FILTER (cell IS NOT NULL AND instant IS NULL) AS first_bad_cell
FROM (SELECT *, unnest(date_columns) AS column_name FROM $delivered_files WHERE pozo IS NOT NULL AND NOT broken) f
LEFT JOIN $delivered_cells c ON c.delivery_id = f.delivery_id AND c.name = f.column_name
GROUP BY ALL
