WITH corpus AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 13) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[place:place + width - 1], ' ')
        FOR place IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items
    WHERE width > 0
),
runs AS (
    SELECT doc_id, unnest([
        {'place': place, 'phrase': array_to_string(words[place:place + width - 1], ' ')}
        FOR place IN range(1, len(words) - width + 2)
    ], recursive := true)
    FROM corpus, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(words_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM corpus LEFT JOIN hits USING (doc_id)
