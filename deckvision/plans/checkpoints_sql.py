"""DuckDB SQL reference queries for the ``checkpoints`` jobs whose results have no random values."""

PUBLISHED_CHECKPOINTS_SQL = """
WITH tensors AS (
  SELECT checkpoint_id, sum(len(vals)) AS n_values,
         sum(list_sum([abs(v::DOUBLE) FOR v IN vals])) AS abs_sum,
         list(chunk_no::BIGINT ORDER BY chunk_no) = range(count(*)) AND count(DISTINCT shape) = 1
           AND sum(len(vals)) = list_product(list_append(any_value(shape), 1)) AS is_whole
  FROM checkpoint_tensors GROUP BY checkpoint_id, param, slot
), totals AS (
  SELECT checkpoint_id, count(*) AS tensors, sum(n_values)::BIGINT AS n_values,
         sum(abs_sum) AS abs_sum, bool_and(is_whole) AS is_whole
  FROM tensors GROUP BY checkpoint_id
), saves AS (
  SELECT *, CASE WHEN model_name IS NULL THEN 'no_header'
                 WHEN is_whole THEN 'published' ELSE 'incomplete' END AS status
  FROM checkpoints FULL JOIN totals USING (checkpoint_id)
)
SELECT checkpoint_id, model_name, epoch, status,
       CASE WHEN status = 'published' THEN tensors END AS tensors,
       CASE WHEN status = 'published' THEN n_values END AS n_values,
       CASE WHEN status = 'published' THEN abs_sum END AS abs_sum
FROM saves
"""

BEST_TENSORS_SQL = """
WITH best AS (
  SELECT * FROM checkpoints
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY
    if(isnan(accuracy_pct), NULL, accuracy_pct) DESC NULLS LAST, epoch, checkpoint_id) = 1
), restored AS (
  SELECT model_name, param, checkpoint_id, epoch, arg_min(shape, chunk_no) AS sizes,
         flatten(list(vals ORDER BY chunk_no))::DOUBLE[] AS whole
  FROM best JOIN checkpoint_tensors USING (checkpoint_id) WHERE slot = 'value' GROUP BY ALL
)
SELECT model_name, param, checkpoint_id, epoch, array_to_string(sizes, 'x') AS shape,
       len(whole) AS n_values, list_sum([abs(v) FOR v IN whole]) AS abs_sum,
       list_sum([abs(v) * (i - 1) FOR v, i IN whole]) AS moment
FROM restored
"""
