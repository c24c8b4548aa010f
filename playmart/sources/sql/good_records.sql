-- The raw records that can be loaded.
SELECT r.* FROM ${raw_records} r ANTI JOIN ${load_error_report} e USING (source, file_path, line_no)
