SELECT file_path, line_no, 'staged' AS outcome, user_id, session_id, ts, page, song FROM ${traced_events}
UNION ALL BY NAME
SELECT file_path, line_no, 'quarantined' AS outcome FROM ${load_error_report} WHERE source = 'log'
