-- Rows written per table by the csv export.
SELECT table_name, 'csv' AS file_format, row_count AS rows_written FROM table_census
