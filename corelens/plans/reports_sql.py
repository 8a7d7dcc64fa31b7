"""DuckDB statements stating what the jobs return that combine several tables.

They build on the statements of single jobs.  Tables are read as views under their names.
"""

from corelens.plans.features_sql import FINITE_SAMPLES_CTE, rate_cte
from corelens.plans.runs_sql import EXTRACT_THROUGHPUT_SQL
from corelens.plans.telemetry_sql import CLEAN_PHASE_LOG_SQL, GRID_CTE, HELD_ALERTS_SQL

SELECT_SERIES_SQL = """
SELECT ts, site, metric_name, namespace, pod, exported_pod, instance, value
FROM metric_samples
WHERE metric_name = 'container_cpu_usage_seconds_total' AND coalesce(namespace, '') = 'core'
  AND regexp_full_match(coalesce(pod, ''), 'upf-.*')
"""

# The load phase in force at ``at`` for rows of ``r``.
_PHASE = """CASE WHEN r.site NOT IN (SELECT site FROM intervals) THEN 'unknown'
            ELSE coalesce((SELECT any_value(i.load_phase) FROM intervals i
                           WHERE i.site = r.site AND r.at >= i.valid_from AND (i.valid_to IS NULL OR r.at < i.valid_to)),
                          'pre_test') END"""

THROUGHPUT_BY_PHASE_SQL = "WITH " + FINITE_SAMPLES_CTE + f""",
intervals AS ({CLEAN_PHASE_LOG_SQL}),
r AS (SELECT *, ts AS at FROM ({EXTRACT_THROUGHPUT_SQL})),
tests AS (
  SELECT r.*, {_PHASE} AS load_phase,
         (SELECT arg_max(s.value, (s.us, s.value)) FROM fs s
          WHERE s.site = r.site AND s.metric_name = 'kube_horizontalpodautoscaler_status_current_replicas'
            AND s.us > epoch_us(r.at) - 300000000 AND s.us <= epoch_us(r.at)) AS replicas
  FROM r)
SELECT site, load_phase, count(*) AS n_tests, count(*) FILTER (WHERE failed) AS n_failed,
       avg(mbps) FILTER (WHERE NOT failed) AS mean_mbps, max(mbps) FILTER (WHERE NOT failed) AS max_mbps,
       avg(parallel_streams) AS mean_streams, avg(replicas) AS mean_replicas
FROM tests GROUP BY site, load_phase
"""

RUN_EVENT_LOG_SQL = """
WITH log AS (
  SELECT run_id, 'snapshot' AS source, snapshot_id AS source_id, site, ts, scenario, phase, ue_count, cpu_upf_pct,
         upf_replicas, pod_restarts, lat_p50_ms, lat_p95_ms, lat_p99_ms, NULL AS from_replicas, NULL AS to_replicas,
         NULL AS event, NULL AS rep, NULL AS duration_s, NULL AS peak_ue
  FROM snapshots
  UNION ALL BY NAME
  SELECT run_id, 'scale_event' AS source, event_id AS source_id, site, ts, phase, from_replicas, to_replicas, event
  FROM scale_events
  UNION ALL BY NAME
  SELECT run_id, 'spike' AS source, spike_id AS source_id, site, spike_start_ts AS ts, rep, duration_s, peak_ue
  FROM spike_schedule)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ts, source, source_id) AS seq, source, source_id, site, ts,
       (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id)) / 60e6 AS elapsed_min, scenario, phase, ue_count,
       cpu_upf_pct, upf_replicas, pod_restarts, lat_p50_ms, lat_p95_ms, lat_p99_ms, from_replicas, to_replicas, event, rep,
       duration_s, peak_ue
FROM log
"""

FAULT_ALERT_COVERAGE_SQL = f"""
WITH fired AS (SELECT * FROM ({HELD_ALERTS_SQL}) WHERE fired_at IS NOT NULL),
answers AS (
  SELECT f.fault_id, a.rule, a.fired_at
  FROM fault_intervals f JOIN fired a
    ON a.site = f.site AND a.fired_at >= f.start_ts AND a.fired_at < f.end_ts + INTERVAL 300 SECOND
   AND (a.rule NOT IN ('pod_cpu', 'pod_restart') OR f.target_pod IS NULL OR a.entity = f.target_pod))
SELECT f.fault_id, f.site, f.kind, count(a.rule) AS n_alerts, count(a.rule) > 0 AS detected,
       arg_min(a.rule, (a.fired_at, a.rule)) AS rule, min(a.fired_at) AS fired_at,
       (epoch_us(min(a.fired_at)) - epoch_us(f.start_ts)) / 1e6 AS delay_s
FROM fault_intervals f LEFT JOIN answers a ON a.fault_id = f.fault_id
GROUP BY f.fault_id, f.site, f.kind, f.start_ts
"""

_EXPORTED = """
exported AS (
  SELECT * FROM fs
  WHERE namespace = 'core' OR metric_name NOT IN ('container_cpu_usage_seconds_total',
        'container_memory_working_set_bytes', 'kube_pod_container_status_restarts_total'))"""

EXPORT_METRIC_CATALOGUE_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + _EXPORTED + "," + GRID_CTE.replace(
    "JOIN fs s", "JOIN exported s") + "," + rate_cte(
    "inc", "'container_cpu_usage_seconds_total', 'fivegs_ep_n3_gtp_indatapktn3upf', 'fivegs_ep_n3_gtp_outdatapktn3upf'",
    60).replace("JOIN fs s", "JOIN exported s") + f""",
intervals AS ({CLEAN_PHASE_LOG_SQL}),
names AS (
  SELECT * FROM (VALUES
    ('container_memory_working_set_bytes', 'memory_working_set_bytes', false),
    ('kube_pod_container_status_restarts_total', 'container_restarts_total', false),
    ('kube_horizontalpodautoscaler_status_current_replicas', 'upf_hpa_current_replicas', false),
    ('fivegs_ep_n3_gtp_indatapktn3upf', 'upf_gtp_in_packets', false),
    ('fivegs_ep_n3_gtp_outdatapktn3upf', 'upf_gtp_out_packets', false),
    ('amf_session', 'amf_ran_ue_count', false),
    ('container_cpu_usage_seconds_total', 'cpu_usage_percent', true),
    ('fivegs_ep_n3_gtp_indatapktn3upf', 'upf_gtp_in_pps', true),
    ('fivegs_ep_n3_gtp_outdatapktn3upf', 'upf_gtp_out_pps', true)) AS t(metric_name, exported_name, rated)),
evaluated AS (
  SELECT site, metric_name, entity, tick, value, false AS rated FROM grid
  UNION ALL
  SELECT site, metric_name, entity, tick,
         increase / 60 * CASE WHEN metric_name = 'container_cpu_usage_seconds_total' THEN 100 ELSE 1 END, true
  FROM inc),
r AS (SELECT e.*, n.exported_name, make_timestamp(e.tick) AS at
      FROM evaluated e JOIN names n ON n.metric_name = e.metric_name AND n.rated = e.rated)
SELECT r.site, r.at AS timestamp, r.exported_name AS metric_name, r.entity AS pod_name, r.value, {_PHASE} AS load_phase
FROM r
"""
