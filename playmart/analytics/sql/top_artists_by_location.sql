SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))::INTEGER AS rank,
    artist_id,
    (SELECT min(name) FROM past_artists WHERE artist_id = audience.artist_id) AS name,
    listeners,
    plays
FROM (
    SELECT location, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM past_songplays
    WHERE artist_id IS NOT NULL AND location != ''
    GROUP BY ALL
) audience
QUALIFY rank <= 5
