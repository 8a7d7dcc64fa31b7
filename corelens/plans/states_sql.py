"""DuckDB statements stating what the workload-state jobs return.

Silhouettes are computed by brute force over every pair of rows of a site,
which is only meant for the small tables the statements are checked on.
"""

from corelens.plans.features_sql import _FEATURES, FEATURE_ROWS_CTE, PHASE_LOG_CTE

_CLUSTER = [c for c in _FEATURES if c.startswith("cpu_")] + [
    "upf_replicas", "gtp_in_pps", "gtp_out_pps", "ran_ue_count"]
_CANDIDATES = [c for c in _FEATURES if c.startswith("cpu_") and c != "cpu_upf"]

_TAGGED = """
tagged AS (
  SELECT f.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM plog p WHERE p.site = f.site) THEN 'unknown'
              ELSE coalesce((SELECT arg_max(p.load_phase, p.ts) FROM plog p
                             WHERE p.site = f.site AND p.ts <= f.bucket), 'pre_test') END AS g
  FROM features f)"""

_SCALED = _TAGGED + f""",
stacked AS (
  SELECT site, bucket, g, feature, x FROM (SELECT site, bucket, g, {", ".join(_CLUSTER)} FROM tagged)
  UNPIVOT (x FOR feature IN ({", ".join(_CLUSTER)}))),
fitted AS (SELECT site, feature, avg(x) AS m, stddev_pop(x) AS s FROM stacked GROUP BY ALL),
zl AS (
  SELECT t.site, t.bucket, t.g, t.feature, (x - m) / CASE WHEN s = 0 THEN 1 ELSE s END AS z
  FROM stacked t JOIN fitted f ON f.site = t.site AND f.feature = t.feature)"""

STATE_PROFILE_SQL = "WITH " + FEATURE_ROWS_CTE + "," + PHASE_LOG_CTE + "," + _TAGGED + f""",
stacked AS (
  SELECT site, g, feature, x FROM (SELECT site, g, {", ".join(_FEATURES)} FROM tagged)
  UNPIVOT (x FOR feature IN ({", ".join(_FEATURES)}))),
means AS (SELECT site, g AS load_phase, feature, avg(x) AS mean FROM stacked GROUP BY ALL)
SELECT site, load_phase, feature, mean,
       (mean - min(mean) OVER w) / (max(mean) OVER w - min(mean) OVER w + 1e-9) AS norm
FROM means WINDOW w AS (PARTITION BY site, feature)
"""

SELECT_VARIABLE_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTE + f""",
stacked AS (
  SELECT site, feature, x FROM (SELECT site, {", ".join(_CANDIDATES)} FROM features)
  UNPIVOT (x FOR feature IN ({", ".join(_CANDIDATES)}))),
spread AS (SELECT site, feature, stddev_samp(x) AS std FROM stacked GROUP BY ALL),
middle AS (SELECT site, quantile_cont(std, 0.5) AS m FROM spread GROUP BY site),
highest AS (
  SELECT site, 'highest_std' AS rule, feature, std,
         row_number() OVER (PARTITION BY site ORDER BY std DESC, feature) AS rn
  FROM spread),
above AS (
  SELECT s.site, 'above_median' AS rule, feature, std,
         row_number() OVER (PARTITION BY s.site ORDER BY feature) AS rn
  FROM spread s JOIN middle m ON m.site = s.site WHERE std > m)
SELECT site, rule, feature, std FROM highest WHERE rn = 1
UNION ALL
SELECT site, rule, feature, std FROM above WHERE rn = 1
"""

SILHOUETTE_BY_PHASE_SQL = "WITH " + FEATURE_ROWS_CTE + "," + PHASE_LOG_CTE + "," + _SCALED + """,
pairs AS (
  SELECT a.site, a.bucket AS ab, any_value(a.g) AS ga, any_value(b.g) AS gb,
         sqrt(sum((a.z - b.z) * (a.z - b.z))) AS d
  FROM zl a JOIN zl b ON a.site = b.site AND a.feature = b.feature AND a.bucket <> b.bucket
  GROUP BY a.site, a.bucket, b.bucket),
per_group AS (SELECT site, ab, ga, gb, avg(d) AS md FROM pairs GROUP BY ALL),
a_b AS (
  SELECT site, ab AS bucket, max(md) FILTER (WHERE gb = ga) AS a,
         min(md) FILTER (WHERE gb <> ga) AS b
  FROM per_group GROUP BY site, ab),
sizes AS (SELECT site, g, count(*) AS n FROM tagged GROUP BY ALL),
scored AS (
  SELECT t.site, t.bucket, t.g,
         CASE WHEN sz.n = 1 OR greatest(x.a, x.b) = 0 THEN 0.0
              ELSE coalesce((x.b - x.a) / greatest(x.a, x.b), 0.0) END AS s
  FROM tagged t JOIN sizes sz ON sz.site = t.site AND sz.g = t.g
  LEFT JOIN a_b x ON x.site = t.site AND x.bucket = t.bucket)
SELECT site, avg(s) AS mean_silhouette, count(DISTINCT g) AS n_groups, count(*) AS n_rows
FROM scored GROUP BY site HAVING count(DISTINCT g) >= 2
"""

CLUSTER_QUALITY_BY_PHASE_SQL = "WITH " + FEATURE_ROWS_CTE + "," + PHASE_LOG_CTE + "," + _SCALED + """,
cent AS (SELECT site, g, feature, avg(z) AS c FROM zl GROUP BY ALL),
dist AS (
  SELECT zl.site, zl.bucket, zl.g, sum((z - c) * (z - c)) AS sq
  FROM zl JOIN cent ON cent.site = zl.site AND cent.g = zl.g AND cent.feature = zl.feature
  GROUP BY ALL),
inertia AS (SELECT site, sum(sq) AS inertia FROM dist GROUP BY site),
spread AS (SELECT site, g, avg(sqrt(sq)) AS s FROM dist GROUP BY ALL),
cd AS (
  SELECT a.site, a.g AS gi, b.g AS gj, sqrt(sum((a.c - b.c) * (a.c - b.c))) AS d
  FROM cent a JOIN cent b ON a.site = b.site AND a.feature = b.feature AND a.g <> b.g
  GROUP BY ALL),
worst AS (
  SELECT cd.site, gi, max((si.s + sj.s) / d) AS r
  FROM cd JOIN spread si ON si.site = cd.site AND si.g = gi
          JOIN spread sj ON sj.site = cd.site AND sj.g = gj
  GROUP BY cd.site, gi),
db AS (SELECT site, avg(r) AS davies_bouldin, count(*) AS k FROM worst GROUP BY site)
SELECT i.site, inertia, davies_bouldin FROM inertia i JOIN db ON db.site = i.site WHERE k >= 2
"""
