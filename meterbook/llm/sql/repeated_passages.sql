-- Every string of 100 bytes, ranked among its equals. All but the first are merged into spans.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents
), strings AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest(list_transform(starts, lambda start: content[start:start + 99])) AS string
    FROM (SELECT DISTINCT *, generate_series(1, octet_length(content) - 99) AS starts FROM texts)
), later AS (
    SELECT doc_id, start
    FROM strings
    QUALIFY row_number() OVER (PARTITION BY string ORDER BY doc_id, start) > 1
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY doc_id ORDER BY start) AS span_no
    FROM (
        SELECT *, start - lag(start, 1, -100) OVER (PARTITION BY doc_id ORDER BY start) > 100 AS opens
        FROM later)
), spans AS (
    SELECT doc_id, list(first ORDER BY first) AS firsts, list(last ORDER BY first) AS lasts
    FROM (
        SELECT doc_id, min(start) AS first, max(start) + 99 AS last
        FROM numbered
        GROUP BY doc_id, span_no)
    GROUP BY doc_id
), cut AS (
    SELECT doc_id, octet_length(content) AS n_bytes, coalesce(len(firsts), 0) AS n_spans,
        unhex(array_to_string(
            list_transform(
                list_zip(list_concat([0], lasts), list_concat(firsts, [n_bytes + 1])),
                lambda gap: hex(content[gap[1] + 1:gap[2] - 1])),
            '')) AS kept
    FROM texts LEFT JOIN spans USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
    sha256(kept) AS kept_sha256
FROM cut
