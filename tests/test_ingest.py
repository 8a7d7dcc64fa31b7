"""Whole ingest jobs: written layouts, quarantine, rejects and date-range reruns."""

from pathlib import Path

from pyspark.sql import functions as F

from corelens.plans import runs, telemetry


def _files(folder: Path) -> dict[str, float]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_metric_ingest_writes_partitions_and_reruns_one_day(spark, odd_dir, tmp_path):
    out = tmp_path / "ingest"
    first = telemetry.ingest_metric_samples(spark, odd_dir, str(out))
    n = first.count()
    assert n > 0
    assert {p.name.split("=")[0] for p in (out / "clean").iterdir() if p.is_dir()} == {"metric_name"}
    reasons = {r[0] for r in spark.read.parquet(str(out / "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"missing", "infinite"} and "missing" in reasons
    assert spark.read.parquet(str(out / "gaps")).count() > 0

    day = str(first.agg(F.min("date")).first()[0])
    before = _files(out / "clean")
    gaps = sorted(map(str, spark.read.parquet(str(out / "gaps")).collect()))
    rerun = telemetry.ingest_metric_samples(spark, odd_dir, str(out), dates=(day, day))
    after = _files(out / "clean")
    assert rerun.count() == n
    untouched = {k: v for k, v in before.items() if f"date={day}" not in k}
    assert all(after.get(k) == v for k, v in untouched.items())
    assert any(f"date={day}" in k and k not in before for k in after)
    # Gaps across midnight and ranks over all days are those of the full run.
    assert sorted(map(str, spark.read.parquet(str(out / "gaps")).collect())) == gaps


def test_scenario_ingest_splits_rejects_with_fields(spark, odd_dir, tmp_path):
    out = tmp_path / "runs"
    clean = runs.ingest_scenario_runs(spark, odd_dir, str(out))
    rejected = spark.read.parquet(str(out / "rejected"))
    fields = {f for r in rejected.select("violations").collect() for f in r[0]}
    assert fields <= {"cpu_upf_pct", "upf_replicas", "ue_count"}
    assert clean.filter((F.col("cpu_upf_pct") > 200) | (F.col("upf_replicas") > 10)
                        | (F.col("ue_count") < 0)).count() == 0
    assert {p.name for p in out.joinpath("clean").iterdir() if p.is_dir()} >= {"scenario=diurnal"}
