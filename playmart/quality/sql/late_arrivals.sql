SELECT
    file_date,
    (file_date - epoch_ms(ts)::DATE)::INTEGER AS days_late,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays
FROM (
    SELECT *, TRY_CAST(regexp_extract(string_split(file_path, '/')[-1], '^\d{4}-\d\d-\d\d') AS DATE) AS file_date
    FROM ${traced_events}
)
WHERE file_date IS NOT NULL AND ts BETWEEN -62135596800000 AND 253402300799999
GROUP BY 1, 2
