WITH best AS (
    SELECT is_new, song_id, struct_pack(title, artist_id, year, duration) AS attributes
    FROM (SELECT false AS is_new, * FROM past_songs UNION ALL SELECT true, * FROM ${songs_dim})
    QUALIFY row_number() OVER (
        PARTITION BY is_new, song_id ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
    ) = 1
)
SELECT
    song_id,
    unnest(coalesce(after, before)),
    CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL OR after IS NOT DISTINCT FROM before THEN 'unchanged'
        ELSE 'updated' END AS action
FROM (SELECT song_id, attributes AS before FROM best WHERE NOT is_new)
FULL JOIN (SELECT song_id, attributes AS after FROM best WHERE is_new) USING (song_id)
