-- The exact answer, from the cosine of every pair under one label.
WITH RECURSIVE usable AS (
    SELECT DISTINCT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE CASE WHEN one.vec_id <> other.vec_id AND len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings WHERE vec_id IS NOT NULL
    UNION
    SELECT reach.vec_id, partner FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(reached) AS component_id FROM reach GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
