-- Refresh history per run day and stage.
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, table_name) AS rn FROM run_log) r WHERE rn = 1
), n AS (
  SELECT run_date, lower(stage) AS stage, lower(status) AS st, trace_id, started_at, ended_at, rows_out, error_message
  FROM once
)
SELECT run_date, stage, count(DISTINCT trace_id) AS attempts,
       count(*) FILTER (WHERE st = 'success') AS tables_built,
       count(*) FILTER (WHERE st = 'failed') AS failures,
       sum(CASE WHEN ended_at IS NOT NULL THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 END)::DOUBLE AS total_seconds,
       CAST(sum(rows_out) AS BIGINT) AS rows_out,
       arg_max(CASE WHEN st = 'failed' THEN split_part(error_message, chr(10), 1) END, started_at)
         FILTER (WHERE st = 'failed') AS last_error
FROM n GROUP BY run_date, stage
