"""Tasks over samples stay small however many samples there are."""

from corelens.operators import counters
from corelens.operators.audit import find_gaps
from corelens.operators.cleaning import by_output_file, finite_series_samples
from corelens.session import ensure_utc, spread_shuffles


def test_no_task_gets_a_large_share_of_many_samples(spark):
    """Made-up samples of 2,000 pods; their values do not compress."""
    ensure_utc(spark)
    raw = spark.range(2_000_000).selectExpr(
        "timestamp_seconds(1772000000 + id) ts", "'a' site", "'amf_session' metric_name", "'amf-' || id % 2000 pod",
        "cast(null as string) exported_pod", "cast(null as string) instance", "'core' namespace",
        "cast(xxhash64(id) as string) value", "timestamp_seconds(1772000001 + id) scraped_at")
    sizes = finite_series_samples(raw).selectExpr("spark_partition_id() task").groupBy("task").count().collect()
    assert sum(r["count"] for r in sizes) == 2_000_000
    assert max(r["count"] for r in sizes) < 200_000


def test_no_task_gets_a_long_series_whole(spark):
    """Made-up samples of one pod, one a second for eleven days."""
    ensure_utc(spark)
    raw = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(1772000000 + id) ts", "'a' site", "'amf_session' metric_name", "'amf-1' pod",
        "cast(null as string) exported_pod", "cast(null as string) instance", "'core' namespace",
        "cast(xxhash64(id) as string) value", "timestamp_seconds(1772000001 + id) scraped_at")
    samples = finite_series_samples(raw)
    bounds = counters.site_tick_bounds(samples, 15)
    for rows in (samples, counters.counter_rate(samples, bounds, 60, 15), counters.sample_on_grid(samples, bounds, 300, 15)):
        sizes = [r["count"] for r in rows.selectExpr("spark_partition_id() task").groupBy("task").count().collect()]
        assert max(sizes) < sum(sizes) / 2


def test_gaps_are_found_within_and_across_hours(spark):
    """Made-up scrape times in minutes: gaps inside an hour, over its end and over two days; one time comes twice."""
    minutes = [0, 0.5, 2, 59.75, 60, 61, 61, 61.25, 3000]
    rows = spark.createDataFrame([(int(m * 60),) for m in minutes], "s int").selectExpr(
        "timestamp_seconds(1772006400 + s) ts", "'a' site", "'m' metric_name", "'e' entity")
    found = find_gaps(rows).orderBy("rank").selectExpr("(unix_seconds(gap_end) - 1772006400) / 60", "gap_s / 60", "rank").collect()
    assert [tuple(r) for r in found] == [(2, 1.5, 1), (59.75, 57.75, 2), (61, 1, 3), (3000, 2938.75, 4)]


def test_two_busy_hours_are_written_by_several_tasks(spark):
    """Made-up samples of one metric, all within an hour and each sent twice."""
    ensure_utc(spark)
    once = spark.range(500_000).selectExpr("timestamp_seconds(1772006400 + id % 3600) ts", "'site-' || id % 1009 site", "'m' metric_name", "id value")
    rows = once.union(once)
    tasks = (by_output_file(rows.selectExpr("*", "date(ts) date"), rows).selectExpr("spark_partition_id() task", "value")
             .groupBy("task").agg({"*": "count", "value": "max"}).collect())
    assert sum(r["count(1)"] for r in tasks) == 1_000_000
    assert max(r["count(1)"] for r in tasks) < 600_000
    assert by_output_file(rows.selectExpr("*", "date(ts) date"), rows).dropDuplicates().count() == 500_000


def test_larger_tables_are_shuffled_in_more_parts(spark, tmp_path):
    """A made-up file of 1 GB that takes no disk."""
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    ensure_utc(spark)
    before = int(spark.conf.get(setting))
    with open(tmp_path / "samples_1.parquet", "wb") as f:
        f.truncate((before + 100) << 21)
    try:
        spread_shuffles(spark, f"{tmp_path}/samples*.parquet")
        ensure_utc(spark)
        assert int(spark.conf.get(setting)) == before + 100
        spread_shuffles(spark, f"{tmp_path}/nothing*.parquet")
        assert int(spark.conf.get(setting)) == before + 100
    finally:
        spark.conf.set(setting, str(before))
