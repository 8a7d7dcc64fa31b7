"""Label matchers, the exported catalogue's files and faults against alerts, on made-up rows."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from corelens.operators import selection
from corelens.plans import telemetry
from corelens.sources.tables import SCHEMAS

START = datetime(2026, 3, 2, 10)
PODS = [None, "", "upf-1-a", "upf-2-a", "xupf-1", "UPF-1-a", "amf", "amf-1", "upf", "upf-1\n", " upf-1", "up"]


@pytest.mark.parametrize("pattern", ["upf-.*", "upf", "upf|amf", "upf-1.*|amf", "", ".*", "upf?", "up.+", "amf(-1)?", "[a-u]pf-1", "upf-1"])
def test_patterns_match_whole_labels(spark, pattern):
    table = spark.createDataFrame([(p,) for p in PODS], "pod string")
    for operator, wanted in (("=~", True), ("!~", False), ("=", None), ("!=", None)):
        fits = (lambda p: bool(re.fullmatch(pattern, p)) == wanted) if wanted is not None else (
            lambda p: (p == pattern) == (operator == "="))
        found = [r["pod"] for r in table.filter(selection.matches("pod", operator, pattern)).collect()]
        assert found == [p for p in PODS if fits(p or "")], operator


def test_matchers_reach_the_scan(spark, small_dir, capsys):
    telemetry.select_series(spark, small_dir, start="2026-03-03", end="2026-03-04").explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    for part in ("EqualTo(metric_name", "EqualTo(namespace,core)", "StringStartsWith(pod,upf-)", "GreaterThanOrEqual(ts"):
        assert part in pushed


def test_unknown_labels_and_operators_are_errors():
    for matcher in (("port", "=", "1"), ("pod", "==", "1")):
        with pytest.raises(ValueError):
            selection.matches(*matcher)


def test_catalogue_has_one_sorted_output_per_metric_with_rows(spark, tmp_path):
    rows = [(START + timedelta(seconds=s), "a", metric, pod, None, None, "core", str(s), START)
            for metric in ("amf_session", "container_memory_working_set_bytes") for pod in ("p-2", "p-1") for s in (0, 20, 40, 600)]
    rows += [(START, "a", "container_cpu_usage_seconds_total", "p-1", None, None, "monitoring", "1", START)]
    spark.createDataFrame(rows, SCHEMAS["metric_samples"]).write.parquet(str(tmp_path / "metric_samples.parquet"))
    spark.createDataFrame([], SCHEMAS["phase_log"]).write.parquet(str(tmp_path / "phase_log.parquet"))
    found = telemetry.export_metric_catalogue(spark, str(tmp_path), str(tmp_path / "out"), end="2026-03-02 10:09:00").collect()
    folders = {p.name for p in Path(tmp_path / "out" / "metrics").glob("metric_name=*")}
    assert folders == {"metric_name=amf_ran_ue_count", "metric_name=memory_working_set_bytes"}
    written = 0
    for file in Path(tmp_path / "out" / "metrics").glob("*/*.parquet"):
        keys = [(r["timestamp"], r["pod_name"]) for r in pq.read_table(file, partitioning=None).to_pylist()]
        assert keys == sorted(keys)
        written += len(keys)
    # Values last five minutes after the sample at 40 s, so ticks run to 330 s and then pause.
    assert written == len(found) == 2 * 2 * 23 and {r["load_phase"] for r in found} == {"unknown"}
    assert telemetry.export_metric_catalogue(spark, str(tmp_path), str(tmp_path / "none"), start="2027-01-01").count() == 0
