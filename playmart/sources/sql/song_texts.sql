-- Each text of each good song record, whole and cut to 256 bytes.
SELECT *, left(value, len(list_filter(range(1, 257), lambda n: strlen(left(value, n)) <= 256))) AS kept_value
FROM (
    SELECT file_path, column_name, object ->> json_key AS value
    FROM ${good_records} JOIN ${declared_fields} USING (source)
    WHERE source = 'song' AND kind = 'text'
)
