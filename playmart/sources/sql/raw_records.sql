-- The non-blank records of both sources. `object` is null unless the body is one JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
FROM (
    SELECT 'log' AS source, file_path, line_no, body FROM log_lines
    UNION ALL
    SELECT 'song', file_path, 1, body FROM song_files
)
WHERE regexp_matches(body, '[^ \t\r\n]')
