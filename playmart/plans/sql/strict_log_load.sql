SELECT
    file_path,
    CASE WHEN first_bad_line IS NULL THEN 'loaded' ELSE 'aborted' END AS status,
    first_bad_line,
    CASE WHEN first_bad_line IS NULL THEN coalesce(good_lines, 0) ELSE 0 END AS rows_loaded
FROM (SELECT DISTINCT file_path FROM log_lines)
LEFT JOIN (SELECT file_path, count(*) AS good_lines FROM ${traced_events} GROUP BY file_path) USING (file_path)
LEFT JOIN (
    SELECT file_path, min(line_no) AS first_bad_line FROM ${load_error_report} WHERE source = 'log' GROUP BY file_path
) USING (file_path)
