"""DuckDB statements stating what the scenario-run and payload jobs return.

Written directly from the job descriptions, independently of the Spark plans;
tables are read as views under their names.  Tests compare each job with its
statement on small and deliberately dirty tables.
"""

# Snapshots with at least one of the six measures present.
_MEASURED = """
measured AS (
  SELECT * FROM snapshots
  WHERE coalesce(cpu_upf_pct, upf_replicas, pod_restarts, lat_p50_ms, lat_p95_ms, lat_p99_ms)
        IS NOT NULL)"""

_RULE_STATE = """CASE WHEN coalesce(cpu_upf_pct, 0) >= 70
            OR (coalesce(upf_replicas, 1) >= 4 AND ue_count >= 100)
       THEN 'HIGH-LOAD' ELSE 'IDLE' END"""

CLASSIFY_BY_RULE_SQL = f"""
SELECT snapshot_id, site, scenario, {_RULE_STATE} AS state,
       (cpu_upf_pct IS NULL OR upf_replicas IS NULL) AS imputed
FROM snapshots
"""

CHANGE_EVENTS_SQL = """
WITH known AS (
  SELECT run_id, ts, snapshot_id, phase, upf_replicas,
         coalesce(lag(upf_replicas) OVER (PARTITION BY run_id ORDER BY ts, snapshot_id), 1.0) AS prev
  FROM snapshots WHERE upf_replicas IS NOT NULL)
SELECT run_id, ts, phase, prev AS from_replicas, upf_replicas AS to_replicas,
       CASE WHEN upf_replicas > prev THEN 'scale-up' ELSE 'scale-down' END AS event
FROM known WHERE upf_replicas <> prev
"""

PHASE_SPANS_SQL = """
SELECT run_id, phase, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_snapshots
FROM snapshots GROUP BY run_id, phase
"""

_MEASURE_NAMES = ["cpu_upf_pct", "upf_replicas", "pod_restarts", "lat_p50_ms", "lat_p95_ms",
                  "lat_p99_ms", "ue_count"]
_LONG = "\n  UNION ALL ".join(
    f"SELECT scenario, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM measured"
    for m in _MEASURE_NAMES)

DESCRIBE_METRICS_SQL = f"""
WITH {_MEASURED},
long AS ({_LONG})
SELECT scenario, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY scenario, measure
"""

SCENARIO_SCORECARD_SQL = f"""
WITH {_MEASURED},
events AS (SELECT run_id, count(*) AS c FROM scale_events GROUP BY run_id),
cards AS (
  SELECT run_id, any_value(site) AS site, any_value(scenario) AS scenario,
         avg(cpu_upf_pct) AS cpu_mean, max(cpu_upf_pct) AS cpu_max,
         avg(lat_p50_ms) AS lat_p50_mean, avg(lat_p95_ms) AS lat_p95_mean,
         max(lat_p99_ms) AS lat_p99_max, coalesce(max(pod_restarts), 0.0) AS pod_restarts,
         avg(upf_replicas) AS rep_mean
  FROM measured GROUP BY run_id)
SELECT c.run_id, site, scenario, cpu_mean, cpu_max, lat_p50_mean, lat_p95_mean, lat_p99_max,
       pod_restarts, coalesce(e.c, 0) AS hpa_scale_events, rep_mean
FROM cards c LEFT JOIN events e ON e.run_id = c.run_id
"""

STABILITY_SUMMARY_SQL = """
WITH counts AS (
  SELECT run_id, phase, upf_replicas AS r, count(*) AS c
  FROM snapshots WHERE upf_replicas IS NOT NULL GROUP BY ALL),
modal AS (
  SELECT run_id, phase, r FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, phase ORDER BY c DESC, r) AS rn FROM counts)
  WHERE rn = 1),
agg AS (
  SELECT run_id, phase, avg(cpu_upf_pct) AS cpu_mean, stddev_samp(cpu_upf_pct) AS cpu_std,
         max(cpu_upf_pct) AS cpu_max, max(pod_restarts) - min(pod_restarts) AS restarts_delta
  FROM snapshots GROUP BY run_id, phase)
SELECT a.run_id, a.phase, cpu_mean, cpu_std, cpu_max,
       CASE WHEN cpu_mean = 0 THEN NULL ELSE cpu_std / cpu_mean END AS cpu_cv,
       m.r AS modal_replicas, restarts_delta
FROM agg a LEFT JOIN modal m ON m.run_id = a.run_id AND m.phase = a.phase
"""

REPLICA_SHARES_SQL = """
SELECT scenario, upf_replicas AS replicas, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY scenario) AS pct
FROM snapshots WHERE upf_replicas IS NOT NULL GROUP BY scenario, upf_replicas
"""

STATE_RUNS_SQL = f"""
WITH states AS (SELECT run_id, snapshot_id, ts, {_RULE_STATE} AS state FROM snapshots),
flagged AS (
  SELECT *, CASE WHEN lag(state) OVER w = state THEN 0 ELSE 1 END AS is_new
  FROM states WINDOW w AS (PARTITION BY run_id ORDER BY ts, snapshot_id)),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY run_id ORDER BY ts, snapshot_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM flagged),
segs AS (
  SELECT run_id, seg, min(ts) AS start_ts, any_value(state) AS state, count(*) AS n_snapshots
  FROM numbered GROUP BY run_id, seg),
last_ts AS (SELECT run_id, max(ts) AS lt FROM snapshots GROUP BY run_id)
SELECT s.run_id, start_ts,
       coalesce(lead(start_ts) OVER (PARTITION BY s.run_id ORDER BY seg), lt) AS end_ts,
       state, n_snapshots
FROM segs s JOIN last_ts l ON l.run_id = s.run_id
"""

BOX_SUMMARY_SQL = """
WITH v AS (SELECT scenario, lat_p99_ms AS x FROM snapshots WHERE lat_p99_ms IS NOT NULL),
q AS (
  SELECT scenario, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY scenario),
j AS (SELECT v.scenario, x, q1, median, q3, q3 - q1 AS iqr FROM v JOIN q ON q.scenario = v.scenario)
SELECT scenario, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * iqr) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * iqr) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * iqr OR x > q3 + 1.5 * iqr) AS n_outliers
FROM j GROUP BY scenario
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT scenario, cpu_upf_pct AS x FROM snapshots WHERE cpu_upf_pct IS NOT NULL),
r AS (
  SELECT scenario, count(*) AS n,
         CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY scenario),
bins AS (SELECT scenario, n, lo, (hi - lo) / 30 AS w, unnest(range(1, 31)) AS bin FROM r),
counted AS (
  SELECT v.scenario, least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) AS bin,
         count(*) AS c
  FROM v JOIN r ON r.scenario = v.scenario GROUP BY ALL)
SELECT b.scenario, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lo, lo + b.bin * w AS hi,
       coalesce(c.c, 0) AS count, coalesce(c.c, 0) / (n * w) AS density
FROM bins b LEFT JOIN counted c ON c.scenario = b.scenario AND c.bin = b.bin
"""

REACTION_TIME_SQL = """
WITH j AS (
  SELECT sp.spike_id, sp.run_id, sp.rep, sp.spike_start_ts AS st, s.ts, s.snapshot_id,
         s.upf_replicas AS r, s.pod_restarts AS pr
  FROM spike_schedule sp LEFT JOIN snapshots s ON s.run_id = sp.run_id),
b AS (
  SELECT spike_id, any_value(run_id) AS run_id, any_value(rep) AS rep, any_value(st) AS st,
         arg_max(r, (ts, snapshot_id)) FILTER (WHERE ts <= st AND r IS NOT NULL) AS baseline,
         arg_max(pr, (ts, snapshot_id))
           FILTER (WHERE ts <= st + INTERVAL 60 SECOND AND pr IS NOT NULL) AS rs_end,
         arg_max(pr, (ts, snapshot_id)) FILTER (WHERE ts <= st AND pr IS NOT NULL) AS rs_start
  FROM j GROUP BY spike_id),
t AS (
  SELECT j.spike_id, min(j.ts) AS trig
  FROM j JOIN b ON b.spike_id = j.spike_id
  WHERE j.ts >= b.st AND j.ts <= b.st + INTERVAL 60 SECOND AND j.r > b.baseline
  GROUP BY j.spike_id),
reactions AS (
  SELECT b.spike_id, b.run_id, b.rep, baseline, trig AS trigger_ts,
         CAST(floor((epoch_us(trig) - epoch_us(st)) / 1e6) AS BIGINT) AS reaction_s,
         trig IS NOT NULL AS triggered, rs_end AS restarts, rs_end - rs_start AS restarts_delta
  FROM b LEFT JOIN t ON t.spike_id = b.spike_id)
"""

REACTION_TIME_SQL_FULL = "WITH " + REACTION_TIME_SQL.strip()[5:] + "\nSELECT * FROM reactions"

REACTION_SUMMARY_SQL = REACTION_TIME_SQL + """
SELECT run_id, count(*) AS n_spikes, count(*) FILTER (WHERE triggered) AS n_triggered,
       avg(reaction_s) AS mean_reaction_s
FROM reactions GROUP BY run_id
"""

_RTTS = r"""
parsed AS (
  SELECT probe_id, run_id, site, ts,
         regexp_extract_all(output, 'time=([0-9]+(?:\.[0-9]+)?)', 1) AS l
  FROM probe_logs),
rtts AS (
  SELECT probe_id, run_id, site, ts, CAST(i AS INTEGER) AS reply_index,
         CAST(l[i] AS DOUBLE) AS rtt_ms
  FROM (SELECT *, unnest(range(1, len(l) + 1)) AS i FROM parsed)
  UNION ALL
  SELECT probe_id, run_id, site, ts, NULL, NULL FROM parsed WHERE len(l) = 0)"""

EXTRACT_PROBE_RTTS_SQL = "WITH " + _RTTS + "\nSELECT * FROM rtts"

LATENCY_PERCENTILES_SQL = "WITH " + _RTTS + """
SELECT probe_id, any_value(run_id) AS run_id, any_value(ts) AS ts, count(rtt_ms) AS n_replies,
       quantile_cont(rtt_ms, 0.5) AS p50, quantile_cont(rtt_ms, 0.95) AS p95,
       quantile_cont(rtt_ms, 0.99) AS p99
FROM rtts GROUP BY probe_id
"""

# Value text of a saved body as a double: NaN and unparseable text are NULL, infinities kept.
_PAYLOAD_VALUE = """CASE WHEN lower(trim({0})) IN ('inf', '+inf', 'infinity', '+infinity')
            THEN CAST('inf' AS DOUBLE)
          WHEN lower(trim({0})) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
          WHEN isnan(try_cast(trim({0}) AS DOUBLE)) THEN NULL
          ELSE try_cast(trim({0}) AS DOUBLE) END"""

FLATTEN_RANGE_RESULTS_SQL = """
WITH ok AS (
  SELECT response_id, site, body FROM range_responses
  WHERE query_kind = 'range' AND json_valid(body)
    AND json_extract_string(body, '$.status') = 'success'),
series AS (
  SELECT response_id, site, body,
         unnest(range(0, CAST(coalesce(json_array_length(body, '$.data.result'), 0) AS BIGINT))) AS i
  FROM ok),
one AS (
  SELECT response_id, site, CAST(i AS INTEGER) AS series_index,
         json_extract(body, '$.data.result[' || i || ']') AS s
  FROM series),
pairs AS (
  SELECT response_id, site, series_index,
         coalesce(json_extract_string(s, '$.metric.pod'), json_extract_string(s, '$.metric.exported_pod'),
                  json_extract_string(s, '$.metric.instance'), 'unknown') AS entity,
         unnest(json_extract(s, '$.values[*]')) AS p
  FROM one)
SELECT response_id, site, series_index, entity,
       make_timestamp(CAST(trunc(CAST(json_extract_string(p, '$[0]') AS DOUBLE) * 1e6) AS BIGINT)) AS ts,
       """ + _PAYLOAD_VALUE.format("json_extract_string(p, '$[1]')") + """ AS value
FROM pairs
"""

FLATTEN_INSTANT_RESULTS_SQL = """
WITH parsed AS (
  SELECT response_id, site, fetched_at,
         json_valid(body) AND json_extract_string(body, '$.status') = 'success' AS success,
         """ + _PAYLOAD_VALUE.format(
    "CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data.result[0].value[1]') END") + """ AS v
  FROM range_responses WHERE query_kind = 'instant'),
checked AS (SELECT *, coalesce(success AND v IS NOT NULL AND isfinite(v), false) AS ok FROM parsed)
SELECT response_id, site, fetched_at, CASE WHEN ok THEN v ELSE 0.0 END AS value, ok FROM checked
"""

EXTRACT_THROUGHPUT_SQL = """
WITH parsed AS (
  SELECT report_id, site, ts, parallel_streams,
         CASE WHEN json_valid(body)
              THEN try_cast(json_extract_string(body, '$.end.sum_received.bits_per_second') AS DOUBLE)
         END AS bps
  FROM iperf_reports),
checked AS (SELECT *, coalesce(bps IS NOT NULL AND NOT isnan(bps), false) AS usable FROM parsed)
SELECT report_id, site, ts, parallel_streams,
       CASE WHEN usable THEN round(bps / 1e6, 2) ELSE 0.0 END AS mbps, NOT usable AS failed
FROM checked
"""

INGEST_SCENARIO_RUNS_SQL = f"""
WITH {_MEASURED}
SELECT * FROM measured
WHERE NOT (coalesce(cpu_upf_pct < 0 OR cpu_upf_pct > 200, false)
           OR coalesce(upf_replicas < 0 OR upf_replicas > 10, false)
           OR coalesce(ue_count < 0, false))
"""


def _band(col: str, low: float, high: float) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} >= {high} THEN 'red' "
            f"WHEN {col} >= {low} THEN 'yellow' ELSE 'green' END AS {col}_band")


SEVERITY_BANDS_SQL = f"""
SELECT snapshot_id, run_id, site, scenario, ts,
       {_band('cpu_upf_pct', 50, 80)},
       {_band('ue_count', 5, 20)},
       {_band('upf_replicas', 2, 4)}
FROM snapshots
"""

_TIMELINE_MEASURES = ["cpu_upf_pct", "upf_replicas", "pod_restarts", "lat_p50_ms", "lat_p95_ms",
                      "lat_p99_ms"]

SCENARIO_TIMELINE_SQL = """
SELECT snapshot_id, run_id, site, scenario, ts, phase,
       (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id)) / 60e6 AS elapsed_min,
       """ + ",\n       ".join(
    f"coalesce({m}, last_value({m} IGNORE NULLS) OVER back, first_value({m} IGNORE NULLS) OVER ahead) AS {m}"
    for m in _TIMELINE_MEASURES) + """,
       CAST(""" + " + ".join(f"CAST({m} IS NULL AS INTEGER)" for m in _TIMELINE_MEASURES) + """ AS INTEGER)
         AS n_filled
FROM snapshots
WINDOW back AS (PARTITION BY run_id ORDER BY ts, snapshot_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       ahead AS (PARTITION BY run_id ORDER BY ts, snapshot_id
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""
