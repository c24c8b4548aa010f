-- The good log records as staging rows, with their origin.
SELECT
    file_path,
    line_no,
    object ->> 'artist' AS artist,
    object ->> 'auth' AS auth,
    object ->> 'firstName' AS first_name,
    object ->> 'gender' AS gender,
    TRY_CAST(object ->> 'itemInSession' AS INTEGER) AS item_in_session,
    object ->> 'lastName' AS last_name,
    TRY_CAST(object ->> 'length' AS DOUBLE) AS length,
    object ->> 'level' AS level,
    object ->> 'location' AS location,
    object ->> 'method' AS method,
    object ->> 'page' AS page,
    TRY_CAST(object ->> 'registration' AS DOUBLE) AS registration,
    TRY_CAST(object ->> 'sessionId' AS BIGINT) AS session_id,
    object ->> 'song' AS song,
    TRY_CAST(object ->> 'status' AS INTEGER) AS status,
    TRY_CAST(object ->> 'ts' AS BIGINT) AS ts,
    object ->> 'userAgent' AS user_agent,
    TRY_CAST(object ->> 'userId' AS BIGINT) AS user_id
FROM ${good_records}
WHERE source = 'log'
