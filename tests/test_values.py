"""Value parsing, entity resolution and sample cleaning."""

import math
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from corelens.functions.values import bucket_of, component_of, entity_of, parse_value, strip_ws
from corelens.operators.cleaning import clean_samples, finite_series_samples

TEXTS = ["1.5", " 42 ", "NaN", "nan", "+Inf", "-Inf", "", "n/a", "--", "1.0e+", None, "1e3", "-0.25"]
EXPECTED = [1.5, 42.0, None, None, math.inf, -math.inf, None, None, None, None, None, 1000.0, -0.25]


def test_parse_value_handles_every_spelling(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, value string")
    got = {r.i: r.v for r in df.select("i", parse_value("value").alias("v")).collect()}
    assert [got[i] for i in range(len(TEXTS))] == EXPECTED


def test_entity_prefers_pod_then_exported_pod_then_instance(spark):
    df = spark.createDataFrame(
        [("upf-7c9-abc", "x", "y"), (None, "smf-1-2", "z"), (None, None, "10.1.2.3:8080"),
         (None, None, None)], "pod string, exported_pod string, instance string")
    rows = df.select(entity_of().alias("e"), component_of(entity_of()).alias("c")).collect()
    assert [(r.e, r.c) for r in rows] == [
        ("upf-7c9-abc", "upf"), ("smf-1-2", "smf"), ("10.1.2.3:8080", "10.1.2.3:8080"),
        ("unknown", "unknown")]


def _raw(spark, rows):
    schema = ("ts timestamp, site string, metric_name string, pod string, exported_pod string, "
              "instance string, namespace string, value string, scraped_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_clean_samples_keeps_infinities_unless_asked(spark):
    t = datetime(2026, 3, 2, 0, 0, 0)
    raw = _raw(spark, [(t, "s", "m", "p", None, None, "core", v, t) for v in
                       ["1", "+Inf", "NaN", "junk", None]])
    assert sorted(r.value for r in clean_samples(raw).collect()) == [1.0, math.inf]
    assert [r.value for r in clean_samples(raw, drop_inf=True).collect()] == [1.0]


def test_finite_samples_drop_exact_repeats_only(spark):
    t = datetime(2026, 3, 2, 0, 0, 0)
    row = (t, "s", "m", "upf-1-a", None, None, "core", "5", t)
    other_arrival = (t, "s", "m", "upf-1-a", None, None, "core", "5", datetime(2026, 3, 2, 1))
    raw = _raw(spark, [row, row, other_arrival, (t, "s", "m", None, None, None, "core", "7", t)])
    out = finite_series_samples(raw).collect()
    assert sorted((r.entity, r.value) for r in out) == [
        ("unknown", 7.0), ("upf-1-a", 5.0), ("upf-1-a", 5.0)]


def test_bucket_is_left_closed_and_epoch_aligned(spark):
    df = spark.createDataFrame([Row(ts=datetime(2026, 3, 2, 0, 0, 59, 999999)),
                                Row(ts=datetime(2026, 3, 2, 0, 1, 0))])
    got = [r.b for r in df.select(bucket_of("ts", 60).alias("b")).orderBy("b").collect()]
    assert got == [datetime(2026, 3, 2, 0, 0), datetime(2026, 3, 2, 0, 1)]
    assert df.select(F.count("ts")).first()[0] == 2


def test_phase_names_and_values_lose_tabs_as_well_as_blanks(spark):
    df = spark.createDataFrame([("D_recovery\t",), ("  B_moderate ",), ("\t 7\n",)], "t string")
    assert [r[0] for r in df.select(strip_ws("t")).collect()] == ["D_recovery", "B_moderate", "7"]
    assert [r[0] for r in df.select(parse_value("t")).collect()] == [None, None, 7.0]
