"""DuckDB SQL reference queries for the jobs in ``score_reports``."""

from deckvision.plans.manifests_sql import CARD_NAMES_SQL, RANK_VOCABULARY_SQL

VALID_SCORES_SQL = """
SELECT run_id, epoch, data_set, batch_no, row_id, label, scored_at,
       (list_position(z, top) - 1)::INT AS pred,
       ln(list_sum([exp(v - top) FOR v IN z])) + (top - z[label + 1]) AS loss
FROM (
  SELECT DISTINCT *, logits::DOUBLE[] AS z, list_max(logits)::DOUBLE AS top FROM score_log
  WHERE label >= 0 AND label < len(logits) AND len([v FOR v IN logits IF isfinite(v)]) = len(logits)
)
"""

# 100 * correct / n, rounded half to even at two decimals using exact integer arithmetic.
ACCURACY_PCT_SQL = """
((20000 * correct + n) // (2 * n) - ((20000 * correct) % (4 * n) = n)::INT) / 100 AS accuracy_pct
"""

_VALIDATION_SPLIT_SCORES_SQL = (
    f"SELECT * FROM ({VALID_SCORES_SQL}) WHERE data_set = 'valid'"
)

_CLASS_NAMES_BY_PRESET_SQL = f"""
SELECT unnest(['rank', 'resnet']) AS preset, class_id, class_name FROM ({RANK_VOCABULARY_SQL})
UNION ALL SELECT 'card', class_id, class_name FROM ({CARD_NAMES_SQL})
"""

TOP_CLASSES_SQL = f"""
WITH predictions AS (
  SELECT DISTINCT run_id, epoch, row_id, CASE WHEN list_count(logits) = len(logits)
    THEN list_position(logits, list_max(logits)) - 1 END::INT AS pred
  FROM score_log
)
SELECT run_id, epoch, row_id, pred, class_name AS pred_name
FROM predictions LEFT JOIN training_runs r USING (run_id)
LEFT JOIN ({_CLASS_NAMES_BY_PRESET_SQL}) v ON v.preset = r.preset AND class_id = pred
"""

EPOCH_ACCURACY_SQL = f"""
SELECT *, {ACCURACY_PCT_SQL} FROM (
  SELECT run_id, epoch, data_set, count(*) AS n, count(*) FILTER (pred = label) AS correct
  FROM ({VALID_SCORES_SQL}) GROUP BY ALL
)
"""

EPOCH_LOSS_SQL = f"""
SELECT run_id, epoch, data_set, sum(size)::BIGINT AS n, count(*) AS batches,
       sum(batch_loss) AS loss_sum, avg(batch_loss) AS loss_mean
FROM (
  SELECT run_id, epoch, data_set, batch_no, count(*) AS size, avg(loss) AS batch_loss
  FROM ({VALID_SCORES_SQL}) GROUP BY ALL
) GROUP BY ALL
"""

CONFUSION_COUNTS_SQL = f"""
SELECT run_id, epoch, label, pred, count(*) AS n FROM ({_VALIDATION_SPLIT_SCORES_SQL}) GROUP BY ALL
"""

CONFUSION_MATRICES_SQL = f"""
WITH counts AS ({CONFUSION_COUNTS_SQL}), classes AS (
  SELECT run_id, epoch, list_distinct(list(label) || list(pred)) AS seen FROM counts GROUP BY ALL
), lines AS (
  SELECT run_id, epoch, unnest(seen) AS label, seen FROM classes
)
SELECT run_id, epoch, label, pred, coalesce(n, 0) AS n
FROM (SELECT run_id, epoch, label, unnest(seen) AS pred FROM lines)
LEFT JOIN counts USING (run_id, epoch, label, pred)
"""

CLASS_REPORTS_SQL = f"""
WITH scores AS ({_VALIDATION_SPLIT_SCORES_SQL}), truths AS (
  SELECT run_id, epoch, label AS class_id, count(*) AS rows, count(*) FILTER (pred = label) AS hits
  FROM scores GROUP BY ALL
), answers AS (
  SELECT run_id, epoch, pred AS class_id, count(*) AS calls FROM scores GROUP BY ALL
), counts AS (
  SELECT run_id, epoch, class_id, coalesce(rows, 0) AS support, coalesce(calls, 0) AS predicted,
         coalesce(hits, 0) AS correct
  FROM truths FULL JOIN answers USING (run_id, epoch, class_id)
)
SELECT *, correct / greatest(predicted, 1) AS prec, correct / greatest(support, 1) AS recall,
       2 * correct / (predicted + support) AS f1
FROM counts
"""

REPORT_AVERAGES_SQL = f"""
WITH weighed AS (
  SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS w
  FROM ({CLASS_REPORTS_SQL})
)
SELECT run_id, epoch, average, sum(w * prec) / sum(w) AS prec, sum(w * recall) / sum(w) AS recall,
       sum(w * f1) / sum(w) AS f1, sum(support)::BIGINT AS n,
       sum(correct) / sum(support) AS accuracy
FROM weighed GROUP BY run_id, epoch, average
"""

SELECTED_AND_VALIDATED_SQL = f"""
WITH accuracies AS ({EPOCH_ACCURACY_SQL}), chosen AS (
  SELECT * FROM accuracies WHERE data_set = 'test' AND accuracy_pct > 0
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy_pct DESC, epoch) = 1
), macro AS (
  SELECT run_id, epoch, avg(f1) AS valid_macro_f1 FROM ({CLASS_REPORTS_SQL}) GROUP BY ALL
)
SELECT run_id, epoch AS best_epoch, chosen.accuracy_pct AS test_accuracy_pct,
       coalesce(valid.n, 0) AS valid_n, valid.accuracy_pct AS valid_accuracy_pct, valid_macro_f1
FROM chosen
LEFT JOIN (SELECT * FROM accuracies WHERE data_set = 'valid') valid USING (run_id, epoch)
LEFT JOIN macro USING (run_id, epoch)
"""

MOST_CONFUSED_PAIRS_SQL = f"""
WITH final_scores AS (
  SELECT preset, label, pred FROM ({_VALIDATION_SPLIT_SCORES_SQL}) JOIN training_runs USING (run_id)
  QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
), pairs AS (
  SELECT preset, label, pred, count(*) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY preset, label) AS share
  FROM final_scores GROUP BY preset, label, pred
), placed AS (
  SELECT *, (row_number() OVER (PARTITION BY preset ORDER BY n DESC, label, pred))::INT AS place
  FROM pairs WHERE label <> pred
), names AS ({_CLASS_NAMES_BY_PRESET_SQL})
SELECT p.preset, place, label, pred, a.class_name AS label_name, b.class_name AS pred_name, n, share
FROM placed p
LEFT JOIN names a ON a.preset = p.preset AND a.class_id = label
LEFT JOIN names b ON b.preset = p.preset AND b.class_id = pred
WHERE place <= 10
"""

HARDEST_VALID_SAMPLES_SQL = f"""
SELECT row_id, filepaths, labels, n, wrong, runs, wrong / n AS error_rate
FROM (
  SELECT row_id, count(*) AS n, count(*) FILTER (pred <> label) AS wrong,
         count(DISTINCT run_id) AS runs
  FROM ({_VALIDATION_SPLIT_SCORES_SQL}) GROUP BY row_id
) LEFT JOIN card_manifest USING (row_id)
WHERE wrong > n / 2
"""

RANK_SUIT_BREAKDOWN_SQL = f"""
WITH parts AS (
  SELECT class_id, strpos(class_name, ' of ') AS cut,
         CASE WHEN cut = 0 THEN class_name ELSE left(class_name, cut - 1) END AS rank,
         CASE WHEN cut = 0 THEN class_name ELSE substr(class_name, cut + 4) END AS suit
  FROM ({CARD_NAMES_SQL})
)
SELECT run_id, epoch, count(*) AS n, count(*) FILTER (pred = label) AS card_correct,
       count(*) FILTER (pred = label OR a.rank = b.rank) AS rank_correct,
       count(*) FILTER (pred = label OR a.suit = b.suit) AS suit_correct
FROM ({_VALIDATION_SPLIT_SCORES_SQL}) JOIN training_runs USING (run_id)
LEFT JOIN parts a ON a.class_id = label LEFT JOIN parts b ON b.class_id = pred
WHERE preset = 'card' GROUP BY run_id, epoch
"""

# Exact baselines for the two approximate, sketch-based reports.
SORTED_LOSSES_SQL = f"""
SELECT run_id, epoch, data_set, list(loss ORDER BY loss) AS losses
FROM ({VALID_SCORES_SQL}) GROUP BY ALL
"""

DISTINCT_MISSES_SQL = f"""
SELECT preset, data_set, count(DISTINCT row_id) AS distinct_samples,
       count(DISTINCT row_id) FILTER (pred <> label) AS distinct_missed
FROM ({VALID_SCORES_SQL}) JOIN training_runs USING (run_id) GROUP BY ALL
"""
