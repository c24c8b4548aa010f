SELECT * EXCLUDE (file_path, line_no) FROM ${traced_events}
