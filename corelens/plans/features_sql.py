"""DuckDB statements stating what the feature jobs return.

They are written independently of the Spark plans: trailing ranges are a
brute-force range join of ticks with samples, and resets are summed over the
ordered list of each range.  Tables are read as views under their names.
"""

from corelens.functions.values import COMPONENTS

FINITE_SAMPLES_CTE = """
raw AS (SELECT DISTINCT * FROM metric_samples),
parsed AS (
  SELECT ts, site, metric_name, coalesce(pod, exported_pod, instance, 'unknown') AS entity,
         namespace, try_cast(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS v
  FROM raw),
fs AS (
  SELECT ts, site, metric_name, entity, namespace, v AS value, epoch_us(ts) AS us
  FROM parsed WHERE v IS NOT NULL AND NOT isnan(v) AND isfinite(v)),
bounds AS (
  SELECT site, CAST(ceil(min(us) / 15e6) AS BIGINT) * 15000000 AS ft,
         CAST(floor(max(us) / 15e6) AS BIGINT) * 15000000 AS lt
  FROM fs GROUP BY site),
ticks AS (SELECT site, unnest(range(ft, lt + 1, 15000000)) AS tick FROM bounds)
"""


def rate_cte(name: str, metrics: str, range_s: int) -> str:
    """CTE ``name`` of (site, metric_name, entity, tick, increase) over a range."""
    r = range_s * 1_000_000
    return f"""
{name}_w AS (
  SELECT t.site, s.metric_name, s.entity, t.tick,
         list(s.value ORDER BY s.us, s.value) AS vs, count(*) AS n,
         min(s.us) AS fu, max(s.us) AS lu
  FROM ticks t JOIN fs s ON s.site = t.site AND s.us > t.tick - {r} AND s.us <= t.tick
  WHERE s.metric_name IN ({metrics})
  GROUP BY ALL HAVING count(*) >= 2),
{name}_d AS (
  SELECT *, (lu - fu) / 1e6 AS span, (lu - fu) / 1e6 / (n - 1) AS gap,
         vs[n] - vs[1] + list_sum(list_transform(range(2, n + 1),
             lambda i: CASE WHEN vs[i] < vs[i - 1] THEN vs[i - 1] ELSE 0 END)) AS delta,
         fu / 1e6 - (tick / 1e6 - {range_s}) AS ds0, tick / 1e6 - lu / 1e6 AS de
  FROM {name}_w),
{name}_e AS (
  SELECT *, CASE WHEN delta > 0 AND span * vs[1] / delta < ds0 THEN span * vs[1] / delta
                 ELSE ds0 END AS ds
  FROM {name}_d WHERE span > 0),
{name} AS (
  SELECT site, metric_name, entity, tick,
         delta * (span + CASE WHEN ds < 1.1 * gap THEN ds ELSE gap / 2 END
                       + CASE WHEN de < 1.1 * gap THEN de ELSE gap / 2 END) / span AS increase
  FROM {name}_e)
"""


_FEATURES = ([f"cpu_{c}" for c in COMPONENTS] + [f"mem_{c}" for c in COMPONENTS]
             + ["upf_replicas", "gtp_in_pps", "gtp_out_pps", "ran_ue_count"])
_PIVOT = ",\n  ".join(f"max(CASE WHEN feature = '{c}' THEN value END) AS {c}" for c in _FEATURES)
_FILL = ",\n  ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY site ORDER BY b "
    f"ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS {c}" for c in _FEATURES)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)

FEATURE_ROWS_CTE = FINITE_SAMPLES_CTE + "," + rate_cte(
    "rates", "'container_cpu_usage_seconds_total', 'fivegs_ep_n3_gtp_indatapktn3upf', "
    "'fivegs_ep_n3_gtp_outdatapktn3upf'", 60) + f""",
cpu1 AS (
  SELECT site, tick, 'cpu_' || split_part(entity, '-', 1) AS feature, avg(100 * increase / 60) AS v
  FROM rates WHERE metric_name = 'container_cpu_usage_seconds_total' GROUP BY ALL),
mem0 AS (
  SELECT site, us, entity, avg(value / 1e6) AS v FROM fs
  WHERE metric_name = 'container_memory_working_set_bytes' GROUP BY ALL),
mem1 AS (
  SELECT site, us AS tick, 'mem_' || split_part(entity, '-', 1) AS feature, avg(v) AS v
  FROM mem0 GROUP BY ALL),
gauge1 AS (
  SELECT site, us AS tick,
         CASE WHEN metric_name = 'amf_session' THEN 'ran_ue_count' ELSE 'upf_replicas' END AS feature,
         avg(value) AS v
  FROM fs WHERE metric_name IN ('amf_session',
                                'kube_horizontalpodautoscaler_status_current_replicas')
  GROUP BY ALL),
gtp1 AS (
  SELECT site, tick,
         CASE WHEN metric_name = 'fivegs_ep_n3_gtp_indatapktn3upf' THEN 'gtp_in_pps'
              ELSE 'gtp_out_pps' END AS feature, sum(increase / 60) AS v
  FROM rates WHERE metric_name <> 'container_cpu_usage_seconds_total' GROUP BY ALL),
long AS (
  SELECT site, feature, CAST(floor(tick / 60e6) AS BIGINT) * 60000000 AS b, avg(v) AS value
  FROM (SELECT * FROM cpu1 UNION ALL SELECT * FROM mem1 UNION ALL SELECT * FROM gauge1
        UNION ALL SELECT * FROM gtp1)
  GROUP BY ALL),
spine AS (
  SELECT site, unnest(range(min(b), max(b) + 1, 60000000)) AS b FROM long
  WHERE feature IN ({", ".join(f"'{c}'" for c in _FEATURES)}) GROUP BY site),
wide AS (
  SELECT site, b,
  {_PIVOT}
  FROM long GROUP BY site, b),
filled AS (
  SELECT site, b,
  {_FILL}
  FROM spine LEFT JOIN wide USING (site, b)),
features AS (
  SELECT site, make_timestamp(b) AS bucket, * EXCLUDE (site, b) FROM filled WHERE {_NOT_NULL})
"""

BUILD_FEATURE_MATRIX_SQL = "WITH " + FEATURE_ROWS_CTE + "SELECT * FROM features"

_CPU_COLS = ", ".join(f"cpu_{c}" for c in COMPONENTS)

LOAD_INDEX_CTE = FEATURE_ROWS_CTE + f""",
idx0 AS (SELECT site, bucket, greatest({_CPU_COLS}) AS cpu_max, upf_replicas FROM features),
idx AS (
  SELECT site, bucket, cpu_max, upf_replicas,
         0.6 * (cpu_max - min(cpu_max) OVER s) / (max(cpu_max) OVER s - min(cpu_max) OVER s + 1e-9)
       + 0.4 * (upf_replicas - min(upf_replicas) OVER s)
             / (max(upf_replicas) OVER s - min(upf_replicas) OVER s + 1e-9) AS load_index
  FROM idx0 WINDOW s AS (PARTITION BY site)),
thr AS (SELECT site, quantile_cont(load_index, 0.92) AS q FROM idx GROUP BY site),
labelled AS (SELECT idx.*, CAST(load_index >= q AS INTEGER) AS label FROM idx JOIN thr USING (site))
"""

PHASE_LOG_CTE = """
plog AS (
  SELECT site, ts, arg_max(regexp_replace(load_phase, '^\\s+|\\s+$', '', 'g'), entry_id) AS load_phase
  FROM phase_log GROUP BY site, ts)
"""

LOAD_INDEX_LABELS_SQL = "WITH " + LOAD_INDEX_CTE + "," + PHASE_LOG_CTE + """
SELECT l.site, l.bucket,
       CASE WHEN NOT EXISTS (SELECT 1 FROM plog p WHERE p.site = l.site) THEN 'unknown'
            ELSE coalesce((SELECT arg_max(p.load_phase, p.ts) FROM plog p
                           WHERE p.site = l.site AND p.ts <= l.bucket), 'pre_test') END AS load_phase,
       l.cpu_max, l.upf_replicas, l.load_index
FROM labelled l WHERE label = 1
"""

PIVOT_COMPONENTS_SQL = "WITH " + FINITE_SAMPLES_CTE + """,
per_pod AS (
  SELECT site, us, entity, avg(value / 1e6) AS v FROM fs
  WHERE metric_name = 'container_memory_working_set_bytes' GROUP BY ALL),
per_component AS (
  SELECT site, us, split_part(entity, '-', 1) AS component, avg(v) AS v FROM per_pod GROUP BY ALL)
SELECT site, component, make_timestamp(CAST(floor(us / 60e6) AS BIGINT) * 60000000) AS bucket,
       avg(v) AS value_mb
FROM per_component GROUP BY ALL
"""

_RESAMPLED = """
means AS (
  SELECT site, entity, CAST(floor(us / 60e6) AS BIGINT) * 60000000 AS b, avg(value) AS v, count(*) AS n
  FROM fs WHERE metric_name = 'amf_session' GROUP BY ALL),
spine AS (
  SELECT site, entity, unnest(range(min(b), max(b) + 1, 60000000)) AS b FROM means
  GROUP BY site, entity),
resampled AS (
  SELECT s.site, s.entity, make_timestamp(s.b) AS bucket, m.v AS value, coalesce(m.n, 0) AS n
  FROM spine s LEFT JOIN means m ON m.site = s.site AND m.entity = s.entity AND m.b = s.b)"""

RESAMPLE_SERIES_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + _RESAMPLED + "\nSELECT * FROM resampled"

FILL_FORWARD_SQL = "WITH " + FINITE_SAMPLES_CTE + "," + _RESAMPLED + """,
carried AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (
              PARTITION BY site, entity ORDER BY bucket
              ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS f
  FROM resampled)
SELECT site, entity, bucket, coalesce(value, f) AS value, value IS NULL AND f IS NOT NULL AS filled
FROM carried
"""

_ROLL = ",\n  ".join(
    f"avg({c}) OVER w AS {c}_roll_mean, coalesce(stddev_samp({c}) OVER w, 0) AS {c}_roll_std"
    for c in ["cpu_amf", "cpu_ausf", "cpu_bsf"])

ROLLING_STATS_SQL = "WITH " + FEATURE_ROWS_CTE + f"""
SELECT site, bucket,
  {_ROLL},
  coalesce(upf_replicas - lag(upf_replicas) OVER (PARTITION BY site ORDER BY bucket), 0) AS hpa_delta
FROM features
WINDOW w AS (PARTITION BY site ORDER BY bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

CALENDAR_PHASE_SQL = "WITH " + FEATURE_ROWS_CTE + """
SELECT site, bucket,
       CASE WHEN hour(bucket) < 7 THEN 'night' WHEN hour(bucket) < 9 THEN 'morning_ramp'
            WHEN hour(bucket) < 17 THEN 'daytime' WHEN hour(bucket) < 21 THEN 'evening_peak'
            ELSE 'night_dropoff' END AS day_phase,
       isodow(bucket) >= 6 AS is_weekend,
       hour(bucket) + minute(bucket) / 60.0 + second(bucket) / 3600.0 AS hour_decimal
FROM features
"""

_FAULT_LABELS = """
faulted AS (
  SELECT f.site, f.bucket,
         CAST(count(fi.kind) > 0 AS INTEGER) AS anomaly_label,
         coalesce(list_sort(list_distinct(list(fi.kind) FILTER (WHERE fi.kind IS NOT NULL))),
                  CAST([] AS VARCHAR[])) AS kinds
  FROM features f
  LEFT JOIN fault_intervals fi ON fi.site = f.site AND fi.start_ts <= f.bucket AND f.bucket < fi.end_ts
  GROUP BY f.site, f.bucket)"""

LABEL_INTERVALS_SQL = "WITH " + FEATURE_ROWS_CTE + "," + _FAULT_LABELS + "\nSELECT * FROM faulted"

DATASET_PROFILE_SQL = "WITH " + FINITE_SAMPLES_CTE + """,
marked AS (
  SELECT s.*, EXISTS (
           SELECT 1 FROM fault_intervals f
           WHERE f.site = s.site AND f.start_ts <= s.ts AND s.ts < f.end_ts
             AND (f.target_pod IS NULL OR f.target_pod = s.entity)) AS labelled
  FROM fs s)
SELECT site, metric_name, CAST(ts AS DATE) AS date, any_value(dayname(ts)) AS day_name,
       count(*) AS n_rows, avg(CAST(labelled AS DOUBLE)) AS labelled_share, avg(value) AS mean,
       stddev_pop(value) AS std_pop, min(value) AS min, max(value) AS max
FROM marked GROUP BY site, metric_name, CAST(ts AS DATE)
"""

_SPLIT = """
split AS (
  SELECT *, row_number() OVER w AS position,
         CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY site))
              THEN 'train' ELSE 'test' END AS split
  FROM features WINDOW w AS (PARTITION BY site ORDER BY bucket))"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + FEATURE_ROWS_CTE + "," + _SPLIT + """
SELECT site, bucket, position, split FROM split
"""

STANDARDISE_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTE + "," + _SPLIT + f""",
stacked AS (
  SELECT site, bucket, split, feature, x FROM split
  UNPIVOT (x FOR feature IN ({", ".join(_FEATURES)}))),
fitted AS (
  SELECT site, feature, avg(x) AS m, stddev_pop(x) AS s FROM stacked WHERE split = 'train' GROUP BY ALL)
SELECT l.site, l.bucket, l.feature, (x - m) / CASE WHEN s = 0 THEN 1 ELSE s END AS z
FROM stacked l JOIN fitted f ON f.site = l.site AND f.feature = l.feature
"""

_ROC = """
scored AS (
  SELECT l.site, l.bucket, l.load_index AS score, l.label AS flag, f.anomaly_label AS y
  FROM labelled l JOIN faulted f ON f.site = l.site AND f.bucket = l.bucket),
totals AS (SELECT site, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY site),
points AS (SELECT site, score, sum(y) AS py, sum(1 - y) AS ny FROM scored GROUP BY site, score),
cum AS (
  SELECT site, score, sum(py) OVER (PARTITION BY site ORDER BY score DESC) AS tp,
         sum(ny) OVER (PARTITION BY site ORDER BY score DESC) AS fp
  FROM points),
roc AS (
  SELECT c.site, c.score AS threshold,
         CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS tpr,
         CASE WHEN neg = 0 THEN 0.0 ELSE fp / neg END AS fpr
  FROM cum c JOIN totals t ON t.site = c.site
  UNION ALL
  SELECT site, CAST('inf' AS DOUBLE), 0.0, 0.0 FROM totals)"""

ROC_LOAD_INDEX_SQL = "WITH " + LOAD_INDEX_CTE + "," + _FAULT_LABELS + "," + _ROC + "\nSELECT * FROM roc"

CHOOSE_THRESHOLD_SQL = "WITH " + LOAD_INDEX_CTE + "," + _FAULT_LABELS + "," + _ROC + """,
tiered AS (
  SELECT *, CASE WHEN tpr >= 0.9 AND fpr <= 0.15 THEN 1 WHEN tpr >= 0.9 THEN 2 ELSE 3 END AS tier
  FROM roc),
best AS (SELECT site, min(tier) AS bt FROM tiered GROUP BY site),
ranked AS (
  SELECT t.*, row_number() OVER (
           PARTITION BY t.site
           ORDER BY CASE WHEN tier < 3 THEN fpr ELSE -(tpr - fpr) END, threshold DESC) AS rn
  FROM tiered t JOIN best b ON b.site = t.site AND t.tier = b.bt)
SELECT site, threshold, tpr, fpr, CAST(tier AS INTEGER) AS tier FROM ranked WHERE rn = 1
"""

_CONFUSION = """
confusion AS (
  SELECT site, count(*) FILTER (WHERE y = 1 AND flag = 1) AS tp,
         count(*) FILTER (WHERE y = 0 AND flag = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND flag = 0) AS fn,
         count(*) FILTER (WHERE y = 0 AND flag = 0) AS tn, count(*) AS n
  FROM scored GROUP BY site),
detection AS (
  SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
  FROM confusion)"""

CLASSIFICATION_METRICS_SQL = "WITH " + LOAD_INDEX_CTE + "," + _FAULT_LABELS + "," + _ROC + "," + _CONFUSION + """
SELECT site, tp, fp, fn, tn, recall, precision, fpr,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       (tp + fp) / n AS flagged_share
FROM detection
"""

CHECK_TARGETS_SQL = "WITH " + LOAD_INDEX_CTE + "," + _FAULT_LABELS + "," + _ROC + "," + _CONFUSION + """
SELECT site, 'recall' AS target, recall AS value, CAST(0.9 AS DOUBLE) AS bound, recall >= 0.9 AS passed
FROM detection
UNION ALL
SELECT site, 'fpr', fpr, CAST(0.15 AS DOUBLE), fpr <= 0.15 FROM detection
"""

CUMULATIVE_PACKETS_SQL = "WITH " + FEATURE_ROWS_CTE + """,
span AS (
  SELECT site, min(b) AS lo, max(b) AS hi FROM long WHERE feature IN ('gtp_in_pps', 'gtp_out_pps') GROUP BY site)
SELECT site, make_timestamp(b) AS bucket, sum(coalesce(gtp_in_pps, 0) * 60) OVER w AS packets_in,
       sum(coalesce(gtp_out_pps, 0) * 60) OVER w AS packets_out
FROM filled JOIN span USING (site) WHERE b BETWEEN lo AND hi
WINDOW w AS (PARTITION BY site ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
