SELECT
    start_time::DATE AS event_date,
    count(*) AS events,
    count(*) FILTER (kind = 'other') AS other_pages,
    count(*) FILTER (kind = 'incomplete') AS incomplete,
    count(*) FILTER (kind = 'play' AND song_rows * artist_rows = 0) AS unmatched,
    count(*) FILTER (kind = 'play' AND song_rows * artist_rows > 0) AS "matched",
    coalesce(sum(song_rows * artist_rows) FILTER (kind = 'play'), 0)::BIGINT AS fact_rows
FROM ${match_counts}
GROUP BY 1
