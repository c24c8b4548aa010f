WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM worded WHERE kind = 'item' AND len(words) > 0
), phrases AS (
    SELECT id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR) FILTER (item_id NOT NULL)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'
