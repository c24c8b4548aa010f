-- The staged events, with times outside the years 1 to 9999 as null, and the second of each.
SELECT *, epoch_ms(ts // 1000 * 1000) AS start_time
FROM (
    SELECT * REPLACE (
        CASE WHEN ts >= -62135596800000 AND ts < 253402300800000 THEN ts END AS ts,
        CASE WHEN registration >= -62135596800000 AND registration < 253402300800000
            THEN registration END AS registration
    )
    FROM staging_events
)
