SELECT
    file_path, column_name, strlen(value)::INTEGER AS original_bytes, strlen(kept_value)::INTEGER AS kept_bytes,
    kept_value
FROM ${song_texts}
WHERE strlen(value) > 256
