WITH events AS ${session_events},
votes AS (SELECT DISTINCT user_id, session_id, ts, page FROM events WHERE page IN ('Like', 'Dislike')),
played AS (
    SELECT user_id, session_id, ts, song, artist FROM events WHERE page = 'NextSong'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, session_id, ts ORDER BY item_in_session DESC, song DESC, artist DESC
    ) = 1
),
credited AS MATERIALIZED (
    SELECT page, song, artist
    FROM votes ASOF JOIN played
        ON votes.user_id = played.user_id AND votes.session_id = played.session_id AND votes.ts > played.ts
)
SELECT song, artist, count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes
FROM credited
GROUP BY song, artist
HAVING count(song || artist) > 0
