SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song, artist))::INTEGER AS rank,
    song,
    artist,
    count(*) AS plays
FROM (
    SELECT time_bucket(INTERVAL 6 HOURS, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18])) AS window_start, song, artist
    FROM ${plays}
    WHERE song IS NOT NULL AND artist IS NOT NULL
)
GROUP BY window_start, song, artist
QUALIFY rank <= 10
