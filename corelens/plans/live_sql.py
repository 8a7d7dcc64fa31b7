"""DuckDB statements stating what the live jobs hold once the stream has read every file.

A live table equals the batch evaluation over all samples, so these are the
batch meanings of each stream.  Tables are read as views under their names.
"""

from corelens.plans.features_sql import FINITE_SAMPLES_CTE, rate_cte

_UPF_RATES = FINITE_SAMPLES_CTE + "," + rate_cte("inc", "'container_cpu_usage_seconds_total'", 60) + """,
upf AS (SELECT site, entity, tick, increase / 60 AS rate FROM inc WHERE split_part(entity, '-', 1) = 'upf')"""

STREAM_CPU_RATE_SQL = "WITH " + _UPF_RATES + """
SELECT site, make_timestamp(tick) AS t, sum(rate) AS cores
FROM upf WHERE tick % 30000000 = 0 GROUP BY site, tick
"""

STREAM_SNAPSHOTS_SQL = "WITH " + _UPF_RATES + """,
windows AS (SELECT DISTINCT site, CAST(floor(us / 30e6) AS BIGINT) * 30000000 AS w FROM fs),
cpu AS (
  SELECT site, w, sum(r) AS c FROM (
    SELECT site, entity, CAST(floor(tick / 30e6) AS BIGINT) * 30000000 AS w, arg_max(rate, tick) AS r
    FROM upf GROUP BY ALL)
  GROUP BY ALL),
reps AS (
  SELECT site, CAST(floor(us / 30e6) AS BIGINT) * 30000000 AS w, arg_max(value, (us, value)) AS r
  FROM fs WHERE metric_name = 'kube_horizontalpodautoscaler_status_current_replicas' GROUP BY ALL),
restarts AS (
  SELECT site, w, sum(v) AS r FROM (
    SELECT site, entity, CAST(floor(us / 30e6) AS BIGINT) * 30000000 AS w,
           arg_max(value, (us, value)) AS v
    FROM fs WHERE metric_name = 'kube_pod_container_status_restarts_total' GROUP BY ALL)
  GROUP BY ALL)
SELECT x.site, make_timestamp(x.w) AS window_start, coalesce(c.c, 0.0) AS cpu_cores,
       coalesce(p.r, 1.0) AS replicas, coalesce(r.r, 0.0) AS restarts,
       c.c IS NULL OR p.r IS NULL OR r.r IS NULL AS imputed
FROM windows x
LEFT JOIN cpu c ON c.site = x.site AND c.w = x.w
LEFT JOIN reps p ON p.site = x.site AND p.w = x.w
LEFT JOIN restarts r ON r.site = x.site AND r.w = x.w
"""

STREAM_UE_HISTORY_SQL = "WITH " + FINITE_SAMPLES_CTE + """,
per_entity AS (
  SELECT site, entity, CAST(floor(us / 30e6) AS BIGINT) * 30000000 AS w,
         arg_max(value, (us, value)) AS v
  FROM fs WHERE metric_name = 'amf_session' GROUP BY ALL),
per_site AS (SELECT site, w, sum(v) AS value FROM per_entity GROUP BY ALL),
hist AS (
  SELECT site, w, list(value) OVER (PARTITION BY site ORDER BY w
                                    ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS history
  FROM per_site)
SELECT site, make_timestamp(w) AS window_start, history, len(history) >= 6 AS ready FROM hist
"""
