"""DuckDB reference implementations of the corpus queries expressible in SQL, used as test oracles."""

REPEATED_PASSAGES = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
  FROM texts
), passages AS (
  SELECT *, CASE WHEN place + 12 <= n THEN string_agg(word, ' ') OVER onward END AS passage
  FROM places
  WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
  SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
  FROM passages
), covered AS (
  SELECT doc_id, place, word, bool_or(is_repeat) OVER behind AS is_removed FROM judged
  WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
         AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
  SELECT ''
  UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
  WHERE NOT contains(filter_order, letter)
), texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT doc_id, part, concat(
           if(len(words) < 100, 'A', ''),
           if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
           if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
           if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
           if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')
         ) AS fails
  FROM texts
), kinds AS (
  SELECT part, fails, count(*) AS n,
         count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS n_good,
         count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS n_toxic
  FROM judged GROUP BY ALL
), fates AS (
  SELECT *, filter_order[step] AS letter,
         coalesce(list_min([i FOR i IN range(1, 6) IF contains(fails, filter_order[i])]), 6) AS goes
  FROM kinds, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
), counted AS (
  SELECT part, filter_order, step::INT AS step, letter,
         sum(if(goes > step, n, 0))::BIGINT AS kept,
         sum(if(goes = step, n, 0))::BIGINT AS removed,
         sum(if(goes < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
         sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
         sum(if(goes = step, n_good, 0))::BIGINT AS good_lost,
         sum(if(goes = step, n_toxic, 0))::BIGINT AS toxic_lost
  FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM counted
"""

SIMILAR_EMBEDDINGS = """
WITH finite AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), usable AS MATERIALIZED (
  SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM finite WHERE norm > 0
), scored AS (
  SELECT query.vec_id AS query_id, other.vec_id,
         list_dot_product(query.vector, other.vector) / (query.norm * other.norm) AS score
  FROM usable AS query JOIN usable AS other
    ON other.vec_id <> query.vec_id AND len(other.vector) = len(query.vector)
  WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER nearest_first)::INT AS rank, vec_id, score FROM scored
WINDOW nearest_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
