"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

NEAREST_EMBEDDINGS = """
WITH whole AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
  FROM embeddings
  WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id != c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_PUNCTUATION_SPLIT_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
  SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
    [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
  ) AS shingle
  FROM split WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
  SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
  SELECT doc_id, {_PUNCTUATION_SPLIT_WORDS} AS words FROM documents
), items AS (
  SELECT item_id::VARCHAR AS item_id, {_PUNCTUATION_SPLIT_WORDS} AS words FROM benchmark
), windows AS (
  SELECT item_id, least(len(words), 13) AS n, unnest(
    [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
  ) AS passage
  FROM items WHERE len(words) > 0
), stretches AS (
  SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest(
    [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
  ) AS passage
  FROM docs, (SELECT DISTINCT n FROM windows)
), hit_words AS (
  SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
  FROM stretches JOIN windows USING (n, passage)
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
  FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
