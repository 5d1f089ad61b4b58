"""DuckDB SQL equivalents of the reports in ``run_reports``."""

_EPOCHS_SQL = "SELECT DISTINCT * FROM epoch_log"

BEST_EPOCHS_SQL = f"""
WITH running AS (
  SELECT run_id, epoch, test_accuracy_pct AS accuracy_pct,
         greatest(0, max(test_accuracy_pct) OVER (PARTITION BY run_id ORDER BY epoch
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS prev_best_pct
  FROM ({_EPOCHS_SQL}) WHERE NOT isnan(test_accuracy_pct)
), saves AS (
  SELECT *, accuracy_pct > prev_best_pct AS is_saved FROM running
)
SELECT *, is_saved AND epoch = max(epoch) OVER (PARTITION BY run_id, is_saved) AS is_winner
FROM saves
"""

# One row per run, early-stopping setting and epoch with a non-null loss, until the run stops.
_STOPPING_STEPS_SQL = f"""
WITH RECURSIVE losses AS (
  SELECT run_id, epoch, test_loss_sum AS loss,
         row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS turn
  FROM ({_EPOCHS_SQL}) WHERE test_loss_sum IS NOT NULL
), steps AS (
  SELECT run_id, patience, unnest([0, 0.125, 1]::DOUBLE[]) AS min_delta, turn, epoch,
         0 AS counter, epoch AS best_epoch, loss AS best_loss
  FROM (SELECT *, unnest([2, 5, 10]) AS patience FROM losses WHERE turn = 1)
  UNION ALL
  SELECT run_id, patience, min_delta, turn, epoch, if(improves, 0, counter + 1),
         if(improves, epoch, best_epoch), if(improves, loss, best_loss)
  FROM (
    SELECT l.*, patience, min_delta, counter, best_epoch, best_loss,
           NOT isnan(best_loss - loss) AND best_loss - loss >= min_delta AS improves
    FROM steps s JOIN losses l ON l.run_id = s.run_id AND l.turn = s.turn + 1
    WHERE counter < patience
  )
)
SELECT * FROM steps
"""

EARLY_STOPPING_SQL = f"""
SELECT run_id, epoch,
       CASE WHEN turn = 1 THEN 'first' WHEN counter = 0 THEN 'improved'
            WHEN counter = 10 THEN 'stopped' ELSE 'waiting' END AS status,
       counter, best_epoch, CASE WHEN NOT isnan(best_loss) THEN best_loss END AS best_loss
FROM ({_STOPPING_STEPS_SQL}) WHERE patience = 10 AND min_delta = 0
"""

RUN_OUTCOMES_SQL = f"""
WITH stops AS (
  SELECT run_id, max(epoch) FILTER (status = 'stopped') AS stop_epoch, max(best_epoch) AS loss_epoch
  FROM ({EARLY_STOPPING_SQL}) GROUP BY run_id
), reached AS (
  SELECT * FROM ({_EPOCHS_SQL}) LEFT JOIN stops USING (run_id)
  WHERE stop_epoch IS NULL OR epoch <= stop_epoch
), peaks AS (
  SELECT run_id, epoch AS accuracy_epoch, test_accuracy_pct AS accuracy_pct FROM reached
  WHERE test_accuracy_pct > 0 AND NOT isnan(test_accuracy_pct)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY test_accuracy_pct DESC, epoch) = 1
)
SELECT run_id, preset, coalesce(n, 0) AS epochs_run, stop_epoch, loss_epoch, accuracy_epoch,
       accuracy_pct, loss_epoch = accuracy_epoch AS epochs_agree
FROM training_runs LEFT JOIN stops USING (run_id) LEFT JOIN peaks USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM reached GROUP BY run_id) USING (run_id)
"""

EARLY_STOPPING_SWEEP_SQL = f"""
WITH ends AS (
  SELECT run_id, patience, min_delta, max(epoch) AS last_epoch, max(counter) = patience AS stopped
  FROM ({_STOPPING_STEPS_SQL}) GROUP BY run_id, patience, min_delta
), logged AS (
  SELECT run_id, epoch,
         CASE WHEN NOT isnan(test_accuracy_pct) THEN test_accuracy_pct ELSE 0 END AS accuracy
  FROM ({_EPOCHS_SQL}) WHERE test_loss_sum IS NOT NULL
), costs AS (
  SELECT run_id, patience, min_delta, stopped, count(*) FILTER (epoch > last_epoch) AS saved,
         max(accuracy) - max(accuracy) FILTER (epoch <= last_epoch) AS lost
  FROM ends JOIN logged USING (run_id) GROUP BY run_id, patience, min_delta, stopped
)
SELECT patience, min_delta, count(run_id) AS runs, count(*) FILTER (stopped) AS stopped_runs,
       coalesce(sum(saved), 0)::BIGINT AS epochs_saved,
       avg(if(stopped, lost, 0)) FILTER (run_id IS NOT NULL) AS mean_accuracy_lost
FROM (SELECT unnest([2, 5, 10]) AS patience)
CROSS JOIN (SELECT unnest([0, 0.125, 1])::DOUBLE AS min_delta)
LEFT JOIN costs USING (patience, min_delta) GROUP BY patience, min_delta
"""

RUN_LEADERBOARD_SQL = f"""
SELECT preset,
       (row_number() OVER (PARTITION BY preset ORDER BY accuracy_pct DESC, epoch, run_id))::INT
         AS place,
       run_id, epoch AS best_epoch, accuracy_pct
FROM ({BEST_EPOCHS_SQL}) JOIN training_runs USING (run_id) WHERE is_winner QUALIFY place <= 10
"""

LEARNING_CURVES_SQL = f"""
SELECT preset, epoch, count(*) AS runs, count(*) FILTER (NOT isfinite(train_loss)) AS diverged_runs,
       avg(train_loss) FILTER (isfinite(train_loss)) AS mean_train_loss,
       avg(test_loss_sum / test_batches) FILTER (test_batches > 0 AND isfinite(test_loss_sum))
         AS mean_test_loss,
       avg(test_accuracy_pct) FILTER (isfinite(test_accuracy_pct)) AS mean_accuracy_pct,
       min(test_accuracy_pct) FILTER (isfinite(test_accuracy_pct)) AS min_accuracy_pct,
       max(test_accuracy_pct) FILTER (isfinite(test_accuracy_pct)) AS max_accuracy_pct
FROM ({_EPOCHS_SQL}) JOIN training_runs USING (run_id) GROUP BY preset, epoch
"""
