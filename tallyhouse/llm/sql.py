"""Brute-force DuckDB reference queries for the corpus results that can be expressed in SQL."""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""

_REACHABLE_CTE = """
reachable(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
          THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), {_REACHABLE_CTE}
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(components.component_id, vec_id) AS component_id,
       coalesce(components.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

EMBEDDING_NEIGHBOURS = f"""
WITH {_VALID_VECTORS_CTE},
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM (SELECT DISTINCT vec_id, vector FROM usable WHERE vec_id % 20 = 0) q
    JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward,
        lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes sa ON sa.doc_id = a.doc_id JOIN sizes sb ON sb.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, sa.size, sb.size
    HAVING 100 * count(*) >= 85 * (sa.size + sb.size - count(*))
), {_REACHABLE_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       coalesce(components.component_id, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""
