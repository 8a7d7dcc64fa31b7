"""DuckDB statements stating what the ingest and metric-query jobs return.

Trailing ranges are evaluated by brute force: every tick is joined with the
samples of its range and the range is handled as an ordered list.  Tables are
read as views under their names.
"""

from corelens.plans.features_sql import FINITE_SAMPLES_CTE, rate_cte

_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_PARSED = f"""CASE WHEN lower({_STRIP.format('value')}) IN ('inf', '+inf', 'infinity', '+infinity')
            THEN CAST('inf' AS DOUBLE)
          WHEN lower({_STRIP.format('value')}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
          ELSE try_cast({_STRIP.format('value')} AS DOUBLE) END"""

CLEAN_SAMPLES_SQL = f"""
WITH p AS (
  SELECT ts, site, metric_name, pod, exported_pod, instance, {_PARSED} AS v FROM metric_samples)
SELECT ts, site, metric_name, pod, exported_pod, instance, v AS value
FROM p WHERE v IS NOT NULL AND NOT isnan(v)
"""

RESOLVE_ENTITY_SQL = """
SELECT site, metric_name, coalesce(pod, exported_pod, instance, 'unknown') AS entity,
       split_part(coalesce(pod, exported_pod, instance, 'unknown'), '-', 1) AS component,
       count(*) AS n_samples
FROM metric_samples GROUP BY ALL
"""

_KEPT_ENTRIES = f"""
kept AS (
  SELECT site, ts,
         arg_max({{'lp': load_phase, 'ps': parallel_streams, 'bw': bandwidth_mbps,
                   'r': upf_replicas}}, entry_id) AS e
  FROM phase_log GROUP BY site, ts),
intervals AS (
  SELECT site, ts AS valid_from, lead(ts) OVER (PARTITION BY site ORDER BY ts) AS valid_to,
         {_STRIP.format('e.lp')} AS load_phase, e.ps AS parallel_streams,
         CASE WHEN isnan(try_cast({_STRIP.format('e.bw')} AS DOUBLE)) THEN NULL
              ELSE try_cast({_STRIP.format('e.bw')} AS DOUBLE) END AS bandwidth_mbps,
         CASE WHEN regexp_full_match({_STRIP.format('e.r')}, '[0-9]+')
              THEN try_cast({_STRIP.format('e.r')} AS INTEGER) END AS upf_replicas
  FROM kept)"""

CLEAN_PHASE_LOG_SQL = "WITH " + _KEPT_ENTRIES + "\nSELECT * FROM intervals"

TAG_LOAD_PHASE_SQL = "WITH " + _KEPT_ENTRIES + """,
logged AS (SELECT DISTINCT site FROM intervals)
SELECT s.ts, s.site, s.metric_name, s.pod, s.value,
       CASE WHEN l.site IS NULL THEN 'unknown' ELSE coalesce(i.load_phase, 'pre_test') END AS load_phase
FROM metric_samples s
LEFT JOIN logged l ON l.site = s.site
LEFT JOIN intervals i ON i.site = s.site AND s.ts >= i.valid_from
                     AND (i.valid_to IS NULL OR s.ts < i.valid_to)
"""

FIND_GAPS_SQL = "WITH " + FINITE_SAMPLES_CTE + """,
times AS (SELECT DISTINCT site, metric_name, entity, us FROM fs),
steps AS (
  SELECT *, us - lag(us) OVER (PARTITION BY site, metric_name, entity ORDER BY us) AS d FROM times),
gaps AS (SELECT site, metric_name, entity, us, d / 1e6 AS gap_s FROM steps WHERE d > 30000000)
SELECT site, metric_name, entity, make_timestamp(us) AS gap_end, gap_s,
       CAST(row_number() OVER (PARTITION BY site, metric_name ORDER BY us, entity) AS INTEGER) AS rank
FROM gaps
"""

COUNTER_INCREASE_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + rate_cte(
    "inc", "'container_cpu_usage_seconds_total'", 300) + """
SELECT site, metric_name, entity, make_timestamp(tick) AS tick, increase FROM inc
"""

COUNTER_RATE_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + rate_cte(
    "inc", "'container_cpu_usage_seconds_total'", 60) + """
SELECT site, metric_name, entity, make_timestamp(tick) AS tick, increase / 60 AS rate FROM inc
"""

SITE_CPU_CORES_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + rate_cte(
    "inc", "'container_cpu_usage_seconds_total'", 60) + """,
per_comp AS (
  SELECT site, split_part(entity, '-', 1) AS component, tick, sum(increase / 60) AS cores,
         count(*) AS n_pods
  FROM inc GROUP BY ALL)
SELECT site, component, make_timestamp(tick) AS tick, cores, n_pods FROM per_comp
UNION ALL
SELECT site, 'all', make_timestamp(tick), sum(increase / 60), count(*) FROM inc GROUP BY site, tick
"""

COUNT_CHANGES_SQL = "WITH " + FINITE_SAMPLES_CTE + """,
w AS (
  SELECT t.site, s.entity, t.tick, list(s.value ORDER BY s.us, s.value) AS vs
  FROM ticks t JOIN fs s ON s.site = t.site AND s.us > t.tick - 60000000 AND s.us <= t.tick
  WHERE s.metric_name = 'kube_horizontalpodautoscaler_status_current_replicas'
  GROUP BY ALL),
c AS (
  SELECT site, entity, tick,
         CAST(coalesce(list_sum(list_transform(range(2, len(vs) + 1),
              lambda i: CASE WHEN vs[i] <> vs[i - 1] THEN 1 ELSE 0 END)), 0) AS BIGINT) AS changes
  FROM w)
SELECT site, entity, make_timestamp(tick) AS tick, changes, changes > 0 AS changed FROM c
"""

GRID_CTE = """
grid AS (
  SELECT t.site, s.metric_name, s.entity, t.tick, arg_max(s.value, (s.us, s.value)) AS value
  FROM ticks t JOIN fs s ON s.site = t.site AND s.us > t.tick - 300000000 AND s.us <= t.tick
  GROUP BY ALL)"""

SAMPLE_ON_GRID_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + GRID_CTE + """
SELECT site, metric_name, entity, make_timestamp(tick) AS tick, value FROM grid
"""

REPLICAS_AT_MAX_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + GRID_CTE + """
SELECT c.site, c.entity, make_timestamp(c.tick) AS tick, c.value AS current, m.value AS maximum,
       c.value >= m.value AS at_max
FROM grid c JOIN grid m ON m.site = c.site AND m.entity = c.entity AND m.tick = c.tick
WHERE c.metric_name = 'kube_horizontalpodautoscaler_status_current_replicas'
  AND m.metric_name = 'kube_horizontalpodautoscaler_spec_max_replicas'
"""

LATEST_AND_PEAK_SQL = "WITH " + FINITE_SAMPLES_CTE + """,
cutoff AS (SELECT max(ts) AS a FROM metric_samples)
SELECT site, metric_name, entity, arg_max(value, (us, value)) AS latest, max(ts) AS latest_ts,
       max(value) FILTER (WHERE ts > a - INTERVAL 1 HOUR) AS peak_1h
FROM fs, cutoff WHERE ts <= a GROUP BY site, metric_name, entity
"""

REGISTRATION_SUCCESS_RATE_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + rate_cte(
    "inc", "'fivegs_amffunction_rm_reginitreq', 'fivegs_amffunction_rm_reginitfail'", 300) + """,
per_site AS (
  SELECT site, tick,
         sum(increase) FILTER (WHERE metric_name = 'fivegs_amffunction_rm_reginitreq') AS ok,
         sum(increase) FILTER (WHERE metric_name = 'fivegs_amffunction_rm_reginitfail') AS fail
  FROM inc GROUP BY site, tick)
SELECT t.site, make_timestamp(t.tick) AS tick,
       CASE WHEN ok IS NULL THEN 100.0
            ELSE least(100.0, 100.0 * (1 - coalesce(fail, 0) / greatest(ok, 1.0))) END AS success_pct
FROM ticks t LEFT JOIN per_site p ON p.site = t.site AND p.tick = t.tick
"""

INGEST_METRIC_SAMPLES_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + _KEPT_ENTRIES + """,
logged AS (SELECT DISTINCT site FROM intervals)
SELECT s.ts, s.site, s.metric_name, s.entity, s.namespace, s.value,
       CASE WHEN l.site IS NULL THEN 'unknown' ELSE coalesce(i.load_phase, 'pre_test') END AS load_phase,
       CAST(s.ts AS DATE) AS date
FROM fs s
LEFT JOIN logged l ON l.site = s.site
LEFT JOIN intervals i ON i.site = s.site AND s.ts >= i.valid_from
                     AND (i.valid_to IS NULL OR s.ts < i.valid_to)
"""

# Alert conditions as (rule, site, entity, tick) rows where the condition holds, and the
# rule table: name, hold and evaluation step in seconds.
_CONDITIONS = (FINITE_SAMPLES_CTE + ","
               + rate_cte("r30", "'container_cpu_usage_seconds_total'", 30) + ","
               + rate_cte("r120", "'container_cpu_usage_seconds_total'", 120) + ","
               + rate_cte("i300", "'kube_pod_container_status_restarts_total'", 300) + ","
               + GRID_CTE + """,
at_max AS (
  SELECT c.site, c.entity, c.tick, c.value >= m.value AS hit
  FROM grid c JOIN grid m ON m.site = c.site AND m.entity = c.entity AND m.tick = c.tick
  WHERE c.metric_name = 'kube_horizontalpodautoscaler_status_current_replicas'
    AND m.metric_name = 'kube_horizontalpodautoscaler_spec_max_replicas'),
rules(rule, hold_s, step_s) AS (
  VALUES ('upf_cpu', 30, 15), ('upf_at_max', 60, 15), ('pod_cpu', 60, 30),
         ('pod_restart', 0, 30), ('hpa_at_max', 120, 30)),
conditions AS (
  SELECT 'upf_cpu' AS rule, site, '' AS entity, tick FROM r30
  WHERE split_part(entity, '-', 1) = 'upf' GROUP BY site, tick HAVING sum(increase / 30) > 0.35
  UNION ALL
  SELECT 'upf_at_max', site, entity, tick FROM at_max WHERE hit
  UNION ALL
  SELECT 'pod_cpu', site, entity, tick FROM r120 WHERE tick % 30000000 = 0 AND increase / 120 > 0.8
  UNION ALL
  SELECT 'pod_restart', site, entity, tick FROM i300 WHERE tick % 30000000 = 0 AND increase > 0
  UNION ALL
  SELECT 'hpa_at_max', site, entity, tick FROM at_max WHERE hit AND tick % 30000000 = 0)""")

HELD_ALERTS_SQL = "WITH " + _CONDITIONS + """,
last_tick AS (SELECT site, max(us) AS hi FROM fs GROUP BY site),
islands AS (
  SELECT c.rule, c.site, c.entity, c.tick, r.hold_s, r.step_s,
         c.tick / (r.step_s * 1000000)
           - row_number() OVER (PARTITION BY c.rule, c.site, c.entity ORDER BY c.tick) AS island
  FROM conditions c JOIN rules r ON r.rule = c.rule),
episodes AS (
  SELECT rule, site, entity, min(tick) AS since, max(tick) AS last_true,
         any_value(hold_s) AS hold_s, any_value(step_s) AS step_s
  FROM islands GROUP BY rule, site, entity, island)
SELECT e.rule, e.site, e.entity, make_timestamp(e.since) AS active_since,
       CASE WHEN e.since + e.hold_s * 1000000 <= e.last_true
            THEN make_timestamp(e.since + e.hold_s * 1000000) END AS fired_at,
       CASE WHEN e.last_true + e.step_s * 1000000
                 <= CAST(floor(l.hi / (e.step_s * 1e6)) AS BIGINT) * e.step_s * 1000000
            THEN make_timestamp(e.last_true + e.step_s * 1000000) END AS ended_at
FROM episodes e JOIN last_tick l ON l.site = e.site
"""

FIRST_BREACH_SQL = "WITH " + _KEPT_ENTRIES + """
SELECT site, 'C_high' AS load_phase, min(valid_from) AS ts, arg_min(upf_replicas, valid_from) AS upf_replicas
FROM intervals
WHERE load_phase = 'C_high' AND upf_replicas IS NOT NULL AND upf_replicas <> 1
GROUP BY site
"""
