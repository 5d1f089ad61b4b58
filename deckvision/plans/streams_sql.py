"""DuckDB SQL reference queries for the final tables produced by the jobs in ``streams``."""

from deckvision.plans.manifests_sql import MANIFEST_LINES_SQL
from deckvision.plans.run_reports_sql import BEST_EPOCHS_SQL, EARLY_STOPPING_SQL
from deckvision.plans.score_reports_sql import ACCURACY_PCT_SQL, VALID_SCORES_SQL

EPOCH_METRICS_SQL = f"""
SELECT run_id, epoch, data_set, n, correct, {ACCURACY_PCT_SQL}, mean_loss, last_scored_at
FROM (
  SELECT run_id, epoch, data_set, count(*) AS n, count(*) FILTER (pred = label) AS correct,
         avg(loss) AS mean_loss, max(scored_at) AS last_scored_at
  FROM ({VALID_SCORES_SQL}) GROUP BY ALL
)
"""

BEST_EPOCH_REGISTRY_SQL = f"""
SELECT DISTINCT run_id, epoch AS best_epoch, accuracy_pct, logged_at
FROM ({BEST_EPOCHS_SQL}) JOIN epoch_log USING (run_id, epoch) WHERE is_winner
"""

RUN_STATES_SQL = f"""
SELECT run_id, epoch AS last_epoch, status = 'stopped' AS is_stopped, counter, best_epoch
FROM ({EARLY_STOPPING_SQL}) QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
"""

CURRENT_MANIFEST_SQL = f"""
SELECT filepaths, class_index, labels, card_type, data_set, file_name, line_no
FROM (
  SELECT * FROM card_manifest WHERE filepaths IS NOT NULL
  UNION ALL BY NAME
  SELECT lines.*, delivered_at FROM ({MANIFEST_LINES_SQL}) lines JOIN manifest_files USING (file_name)
  WHERE status = 'ok'
)
QUALIFY row_number() OVER (PARTITION BY filepaths
  ORDER BY delivered_at DESC NULLS LAST, file_name DESC, line_no DESC, row_id DESC) = 1
"""
