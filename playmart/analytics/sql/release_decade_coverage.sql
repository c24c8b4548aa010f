SELECT
    decade,
    count(DISTINCT listed.song_id) AS songs,
    count(DISTINCT play.song_id) AS played_songs,
    count(play.song_id) AS plays,
    count(DISTINCT user_id) AS listeners
FROM (
    SELECT song_id, CASE WHEN max(year) > 0 THEN max(year) // 10 * 10 ELSE 0 END AS decade
    FROM past_songs GROUP BY song_id
) listed
LEFT JOIN past_songplays play ON play.song_id = listed.song_id
GROUP BY decade
