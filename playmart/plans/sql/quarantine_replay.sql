WITH quarantined AS MATERIALIZED (
    SELECT file_path, line_no, CASE WHEN reason = 'too_long' THEN body END AS object
    FROM ${load_error_report} WHERE source = 'log'
),
cut AS (
    SELECT *, [
        left(text, len(list_filter(range(1, 257), lambda n: strlen(left(text, n)) <= 256)))
        FOR text IN json_extract_string(object, ['page', 'song', 'artist', 'userAgent'])
    ] AS texts
    FROM quarantined
)
SELECT file_path, line_no, CASE WHEN object IS NULL THEN 'quarantined' ELSE 'recovered' END AS outcome,
    TRY_CAST(object ->> 'userId' AS BIGINT) AS user_id, TRY_CAST(object ->> 'sessionId' AS BIGINT) AS session_id,
    TRY_CAST(object ->> 'ts' AS BIGINT) AS ts, texts[1] AS page, texts[2] AS song, texts[3] AS artist,
    texts[4] AS user_agent
FROM cut
