"""DuckDB statements stating what the cost jobs return.

Tables are read as views under their names.
"""

# Monthly cost of both options per site: one row per (site, option) with each component.
_OPTION_COSTS = """
prices AS (SELECT DISTINCT region, component, unit_price_usd, monthly_quantity FROM price_list),
region_prices AS (
  SELECT region,
         max(unit_price_usd) FILTER (WHERE component = 'node_hour') AS node_hour,
         max(unit_price_usd * monthly_quantity) FILTER (WHERE component = 'control_plane_hour')
           AS control_plane,
         max(unit_price_usd * monthly_quantity) FILTER (WHERE component = 'storage_gb_month')
           AS storage,
         max(unit_price_usd * monthly_quantity) FILTER (WHERE component = 'transfer_gb') AS transfer,
         max(unit_price_usd * monthly_quantity) FILTER (WHERE component = 'monitoring_month')
           AS monitoring
  FROM prices GROUP BY region),
usage AS (
  SELECT site, avg(upf_replicas) AS mean_replicas, count(upf_replicas) AS n
  FROM snapshots WHERE upf_replicas IS NOT NULL GROUP BY site),
options AS (
  SELECT p.*, 'fixed' AS option, CAST(p.fixed_replicas AS DOUBLE) AS r
  FROM site_plans p JOIN usage u ON u.site = p.site
  UNION ALL
  SELECT p.*, 'autoscaled', u.mean_replicas FROM site_plans p JOIN usage u ON u.site = p.site),
costs AS (
  SELECT o.site, o.option, o.capex_usd, o.maintenance_rate, o.refresh_year, o.migration_usd,
         rp.control_plane, o.base_nodes * rp.node_hour * 730 AS base_nodes,
         o.r * rp.node_hour * 730 AS upf_nodes, rp.storage, rp.transfer, rp.monitoring,
         rp.control_plane + o.base_nodes * rp.node_hour * 730 + o.r * rp.node_hour * 730
           + rp.storage + rp.transfer + rp.monitoring AS total
  FROM options o JOIN region_prices rp ON rp.region = o.region),
totals AS (
  SELECT site, max(total) FILTER (WHERE option = 'fixed') AS f,
         max(total) FILTER (WHERE option = 'autoscaled') AS a,
         any_value(capex_usd) AS capex_usd, any_value(maintenance_rate) AS maintenance_rate,
         any_value(refresh_year) AS refresh_year, any_value(migration_usd) AS migration_usd
  FROM costs GROUP BY site)"""

CAPACITY_SAVING_SQL = """
SELECT s.site, count(*) AS n_samples, avg(upf_replicas) AS mean_replicas, p.fixed_replicas,
       1 - avg(upf_replicas) / p.fixed_replicas AS saving
FROM snapshots s JOIN site_plans p ON p.site = s.site
WHERE upf_replicas IS NOT NULL GROUP BY s.site, p.fixed_replicas
"""

_COMPONENTS = ["control_plane", "base_nodes", "upf_nodes", "storage", "transfer", "monitoring",
               "total"]

ITEMISED_COST_SQL = "WITH " + _OPTION_COSTS + """
SELECT site, option, component, monthly_usd, 12 * monthly_usd AS yearly_usd FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT site, option, '{c}' AS component, {c} AS monthly_usd FROM costs" for c in _COMPONENTS
) + ")"

AUTOSCALING_SAVING_SQL = "WITH " + _OPTION_COSTS + """
SELECT site, f AS fixed_monthly, a AS autoscaled_monthly, f - a AS monthly_saving,
       100 * (f - a) / f AS monthly_pct, 12 * (f - a) AS yearly_saving,
       60 * (f - a) AS five_year_saving,
       100 * 60 * (f - a) / (60 * f + migration_usd) AS five_year_pct
FROM totals
"""

CUMULATIVE_TCO_SQL = "WITH " + _OPTION_COSTS + """,
years AS (SELECT t.*, CAST(y AS INTEGER) AS year FROM totals t, range(0, 6) r(y)),
annual AS (
  SELECT site, 'hardware' AS option, year,
         CASE WHEN year = 0 THEN capex_usd
              ELSE maintenance_rate * capex_usd
                   + CASE WHEN year = refresh_year THEN capex_usd ELSE 0 END END AS annual_usd
  FROM years
  UNION ALL
  SELECT site, 'fixed', year, CASE WHEN year = 0 THEN migration_usd ELSE 12 * f END FROM years
  UNION ALL
  SELECT site, 'autoscaled', year, CASE WHEN year = 0 THEN migration_usd ELSE 12 * a END FROM years)
SELECT site, option, year, annual_usd,
       sum(annual_usd) OVER (PARTITION BY site, option ORDER BY year) AS cumulative_usd
FROM annual
"""

BREAK_EVEN_SQL = "WITH " + _OPTION_COSTS + """,
rates AS (
  SELECT site, unnest([0.08, 0.10, 0.12, 0.15, 0.18, 0.20]) AS rate FROM totals
  UNION
  SELECT site, maintenance_rate FROM totals),
swept AS (
  SELECT r.site, r.rate, r.rate * t.capex_usd / 12 - t.a AS monthly_saving, t.migration_usd
  FROM rates r JOIN totals t ON t.site = r.site)
SELECT site, rate, monthly_saving,
       CASE WHEN monthly_saving > 0 THEN migration_usd / monthly_saving END AS months,
       (SELECT CAST(min(m) AS INTEGER) FROM range(0, 37) g(m)
        WHERE m * monthly_saving - migration_usd >= 0) AS first_month
FROM swept
"""

TCO_BREAKDOWN_SQL = "WITH " + _OPTION_COSTS + """,
parts AS (
  SELECT site, 'hardware' AS option, 'purchase' AS category,
         capex_usd * (1 + CASE WHEN refresh_year BETWEEN 1 AND 5 THEN 1 ELSE 0 END) AS usd
  FROM totals
  UNION ALL
  SELECT site, 'hardware', 'maintenance', maintenance_rate * capex_usd * 5 FROM totals
  UNION ALL
  SELECT site, option, 'migration', migration_usd FROM costs
""" + "".join(f"  UNION ALL\n  SELECT site, option, '{c}', {c} * 60 FROM costs\n"
              for c in ["control_plane", "base_nodes", "upf_nodes", "storage", "transfer",
                        "monitoring"]) + """)
SELECT site, option, category, usd AS total_usd,
       usd / sum(usd) OVER (PARTITION BY site, option) AS share
FROM parts
"""
