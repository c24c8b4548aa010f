WITH visits AS (
    SELECT DISTINCT user_id, session_id, item_in_session::BIGINT AS item, page FROM staging_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL AND page IS NOT NULL
),
steps AS (
    SELECT min(page) AS page, item, lead(item) OVER session AS next_item, lead(min(page)) OVER session AS next_page
    FROM visits
    GROUP BY user_id, session_id, item
    WINDOW session AS (PARTITION BY user_id, session_id ORDER BY item)
)
SELECT page, next_page, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps
WHERE next_item IS NULL OR next_item = item + 1
GROUP BY page, next_page
