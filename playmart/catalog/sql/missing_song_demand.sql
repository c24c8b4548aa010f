SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners, max(start_time) AS last_played
FROM ${plays} play
SEMI JOIN ${unmatched_credits} unmatched USING (song, artist)
ANTI JOIN ${plays_normalized_match} respelled USING (song, artist)
ANTI JOIN ${plays_fuzzy_match} mistyped USING (song, artist)
GROUP BY song, artist
