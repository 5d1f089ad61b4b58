"""DuckDB SQL equivalents of the jobs in ``manifests``."""

RANK_VOCABULARY_SQL = """
SELECT (row_number() OVER (ORDER BY card_type) - 1)::INT AS class_id,
       card_type AS class_name, count(*) AS n
FROM card_manifest WHERE card_type IS NOT NULL GROUP BY card_type
"""

CARD_NAMES_SQL = """
SELECT class_index AS class_id, arg_min(labels, row_id) AS class_name
FROM card_manifest WHERE class_index IS NOT NULL AND labels IS NOT NULL GROUP BY class_index
"""

CARD_VOCABULARY_SQL = """
WITH firsts AS (
  SELECT labels AS class_name, row_id AS first_row_id,
         count(*) OVER (PARTITION BY labels) AS n, class_index
  FROM card_manifest WHERE labels IS NOT NULL AND NOT contains(filepaths, 'output')
  QUALIFY row_id = min(row_id) OVER (PARTITION BY labels)
), numbered AS (
  SELECT (row_number() OVER (ORDER BY first_row_id) - 1)::INT AS class_id, * FROM firsts
)
SELECT *, coalesce(class_index = class_id, false) AS matches_index FROM numbered
"""

MANIFEST_LINES_SQL = r"""
WITH files AS (
  SELECT file_name,
         string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
  FROM manifest_files
), lines AS (
  SELECT file_name, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line FROM files
), records AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
           FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
         ] END AS fields
  FROM lines
), picked AS (
  SELECT r.file_name, r.line_no, r.fields, h.fields AS names,
         ['class index', 'filepaths', 'labels', 'card type', 'data set'] AS wanted
  FROM records r JOIN records h ON r.file_name = h.file_name AND h.line_no = 1
  WHERE r.line_no > 1 AND r.line <> ''
), valued AS (
  SELECT *, [fields[list_position(names, w)] FOR w IN wanted] AS v FROM picked
), checked AS (
  SELECT file_name, line_no, v, CASE
    WHEN list_sort([n FOR n IN names IF list_contains(wanted, n)])
         IS DISTINCT FROM list_sort(wanted) THEN 'bad_header'
    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
    WHEN list_contains(v, '') THEN 'missing_value'
    WHEN NOT regexp_full_match(v[1], '[0-9]{1,9}') THEN 'bad_index'
    ELSE 'ok' END AS status
  FROM valued
)
SELECT file_name, line_no, status, ok[1]::INT AS class_index, ok[2] AS filepaths,
       ok[3] AS labels, ok[4] AS card_type, ok[5] AS data_set
FROM (SELECT *, CASE WHEN status = 'ok' THEN v END AS ok FROM checked)
"""

DELIVERED_RANK_CODES_SQL = f"""
SELECT file_name, line_no, card_type, class_id AS rank_code, class_id IS NOT NULL AS is_known
FROM ({MANIFEST_LINES_SQL}) LEFT JOIN ({RANK_VOCABULARY_SQL}) ON card_type = class_name
WHERE status = 'ok'
"""

CLASS_NAME_AUDIT_SQL = """
WITH combinations AS (
  SELECT min(row_id) AS first_row_id, class_index, labels, card_type, count(*) AS n,
         class_index IS NULL OR labels IS NULL OR card_type IS NULL AS has_null
  FROM card_manifest GROUP BY class_index, labels, card_type
)
SELECT * EXCLUDE (has_null), CASE
  WHEN has_null THEN 'incomplete'
  WHEN class_index NOT BETWEEN 0 AND 52 THEN 'out_of_range'
  WHEN row_number() OVER (PARTITION BY class_index, has_null ORDER BY n DESC, first_row_id) = 1
    THEN 'main'
  ELSE 'conflict' END AS status
FROM combinations
"""

_CLEAN_ROWS_SQL = """
SELECT row_id, data_set AS split, filepaths AS path, class_index, labels, card_type
FROM card_manifest
WHERE filepaths IS NOT NULL AND (data_set IN ('test', 'valid')
  OR (data_set = 'train' AND NOT regexp_matches(filepaths, 'output|.lnk')))
"""
_ORDINAL_SQL = "row_number() OVER (PARTITION BY split ORDER BY row_id) - 1 AS ordinal"

RANK_SPLITS_SQL = f"""
SELECT row_id, split, path, class_id AS label, class_name, {_ORDINAL_SQL}
FROM ({_CLEAN_ROWS_SQL}) JOIN ({RANK_VOCABULARY_SQL}) ON card_type = class_name WHERE class_id < 13
"""

CARD_SPLITS_SQL = f"""
SELECT row_id, split, path, class_index AS label, class_name, {_ORDINAL_SQL}
FROM ({_CLEAN_ROWS_SQL}) LEFT JOIN ({CARD_NAMES_SQL}) ON class_index = class_id
WHERE class_index BETWEEN 0 AND 52
"""

SUIT_SPLITS_SQL = f"""
SELECT row_id, split, path, label, class_name, {_ORDINAL_SQL}
FROM ({_CLEAN_ROWS_SQL})
JOIN (VALUES (0, 'clubs'), (1, 'diamonds'), (2, 'hearts'), (3, 'spades')) suits(label, class_name)
  ON ends_with(labels, ' of ' || class_name)
"""

FILTER_FUNNEL_SQL = f"""
WITH labelled AS (
  SELECT 'rank' AS target, data_set, filepaths, class_id AS label, 12 AS last_label
  FROM card_manifest LEFT JOIN ({RANK_VOCABULARY_SQL}) ON card_type = class_name
  UNION ALL
  SELECT 'card', data_set, filepaths, class_index, 52 FROM card_manifest
), placed AS (
  SELECT *, CASE WHEN data_set IN ('train', 'test', 'valid') THEN data_set ELSE 'other' END AS split
  FROM labelled
)
SELECT target, split, CASE
  WHEN split = 'other' THEN 'unknown_split'
  WHEN filepaths IS NULL THEN 'no_path'
  WHEN split = 'train' AND contains(filepaths, 'output') THEN 'output_path'
  WHEN split = 'train' AND regexp_matches(filepaths, '.lnk') THEN 'link_path'
  WHEN target = 'rank' AND label = 13 THEN 'dropped_class'
  WHEN label IS NULL OR label NOT BETWEEN 0 AND last_label THEN 'bad_label'
  ELSE 'kept' END AS outcome, count(*) AS n
FROM placed GROUP BY ALL
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH grid AS (
  SELECT unnest(['train', 'test', 'valid']) AS split, code::INT AS label FROM range(53) codes(code)
), counts AS (
  SELECT split, label, count(path) AS n, count(DISTINCT path) AS distinct_paths,
         (sum(count(path)) OVER (PARTITION BY split))::BIGINT AS split_n
  FROM grid LEFT JOIN ({CARD_SPLITS_SQL}) USING (split, label) GROUP BY split, label
)
SELECT split, label, class_name, n, distinct_paths, split_n,
       CASE WHEN split_n = 0 THEN 0 ELSE n / split_n END AS share
FROM counts LEFT JOIN ({CARD_NAMES_SQL}) ON label = class_id
"""

TEST_BATCHES_SQL = f"""
WITH tests AS (
  SELECT 'rank' AS preset, 32 AS size, row_id, ordinal, split FROM ({RANK_SPLITS_SQL})
  UNION ALL SELECT 'resnet', 12, row_id, ordinal, split FROM ({RANK_SPLITS_SQL})
  UNION ALL SELECT 'card', 12, row_id, ordinal, split FROM ({CARD_SPLITS_SQL})
)
SELECT preset, row_id, ordinal, ordinal // size AS batch_no,
       count(*) OVER (PARTITION BY preset, ordinal // size) = size AS is_scored
FROM tests WHERE split = 'test'
"""

PRESET_SPLIT_SIZES_SQL = f"""
WITH prepared AS (
  SELECT 'rank' AS preset, 32 AS size, split, path FROM ({RANK_SPLITS_SQL})
  UNION ALL SELECT 'resnet', 12, split, path FROM ({RANK_SPLITS_SQL})
  UNION ALL SELECT 'card', 12, split, path FROM ({CARD_SPLITS_SQL})
  UNION ALL SELECT 'suit', 12, split, path FROM ({SUIT_SPLITS_SQL})
)
SELECT preset, split, count(*) AS n, count(DISTINCT path) AS distinct_paths,
       if(split = 'valid', 1, size) AS batch_size, n // batch_size AS batches,
       n - batches * batch_size AS left_over
FROM prepared GROUP BY preset, split, size
"""
