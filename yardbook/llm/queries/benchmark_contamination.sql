-- The words of each document that lie in a window of a benchmark item, and those items.
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
),
item_windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda n: array_to_string(words[n:n + width - 1], ' ') || ' ')) AS phrase
    FROM item_words
),
document_windows AS (
    SELECT doc_id, start, word, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM document_words
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows
        ON word = split_part(phrase, ' ', 1) AND starts_with(ahead, phrase)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
