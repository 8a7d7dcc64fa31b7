"""Connected components of link tables."""

import time

from corelens.llm.components import components


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_finished_steps_leave_no_shuffle_files(spark):
    """Made-up chain of 200 links, which takes several steps."""
    before = _shuffle_files(spark)
    groups = components(spark.range(1, 201).selectExpr("id a", "id + 1 b"))
    for _ in range(40):  # files are deleted in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.25)
    assert not left
    assert {tuple(r) for r in groups.collect()} == {(i, 1) for i in range(1, 202)}
