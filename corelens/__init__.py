"""corelens: fleet telemetry analytics for mobile-core deployments on Spark.

The library turns raw metric samples, load-phase logs, scenario snapshots, probe
output and saved query bodies into aligned feature tables, counter rates, alerts,
anomaly scores, workload states, forecasts, statistical tests and cost roll-ups.
Every operator is a plain function over DataFrames keyed by ``site`` so that one
plan serves a whole fleet.
"""

__version__ = "0.1.0"
