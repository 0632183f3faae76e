-- Rows written per table by the parquet export.
SELECT table_name, 'parquet' AS file_format, row_count AS rows_written FROM table_census
