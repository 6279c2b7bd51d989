-- Every window of every item, joined with every run of as many words in every document.
WITH items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT DISTINCT item_id, words[start:start + 9] AS phrase
    FROM items, generate_series(1, greatest(len(words) - 9, 1)) AS starts(start)
    WHERE len(words) > 0
), ahead AS (
    SELECT row_no, start,
        list(word) OVER (
            PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), hits AS (
    SELECT row_no, item_id, unnest(range(start, start + len(phrase))) AS place
    FROM (
        SELECT row_no, start, words[1:size] AS phrase
        FROM ahead JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(words)
    ) JOIN windows USING (phrase)
), counted AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, counted.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN counted USING (row_no)
