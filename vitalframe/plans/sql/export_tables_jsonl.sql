-- Rows written per table by the jsonl export.
SELECT table_name, 'jsonl' AS file_format, row_count AS rows_written FROM table_census
