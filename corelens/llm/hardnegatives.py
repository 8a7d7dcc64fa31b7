"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Each positive opens a window of scores that ends at its own.  The ends cut an anchor's
scores into slots that don't overlap.  While vectors are compared block by block, only the
best few of each slot are kept; the best of a window are then the first of all slots from
its end downwards, so one small list per anchor answers all of its windows, however much
they overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.llm.nearest import matrix
from corelens.session import scratch_path

#: Rows and anchors that meet in one task, and anchors whose scores are held at a time.
BLOCK_ROWS, BLOCK_ANCHORS, SCORED = 8192, 4096, 256


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating point, which is faster, serves as long as it is exact."""
    bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
    if bound < 2**53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _first(order: np.ndarray, group: np.ndarray, k: int) -> np.ndarray:
    """Of rows in ``order``, in which groups are together, the first ``k`` of each group."""
    group = group[order]
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    place = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[place < k]


def _best_of_slots(scores: np.ndarray, ids: np.ndarray, ends: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each slot; ``ends`` are the upper ends of the slots, and higher scores have none."""
    slot = np.searchsorted(ends, scores)
    return _first(np.lexsort((ids, -scores, slot)), slot, k) if len(scores) else np.zeros(0, np.int64)


def _meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, choose, k: int, width: int) -> DataFrame:
    """Compare every anchor with every row, in blocks, and keep what ``choose`` picks: ``anchor_id``, ``id``, ``score``.

    ``choose`` gets one anchor's fields, and labels, ids and scores of a block of rows.
    """
    blocks, sheets = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("sheet", part(sheets)).withColumn("block", every(blocks))
    stored = rows.withColumn("block", part(blocks)).withColumn("sheet", every(sheets))

    def compare(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(asked) and len(block):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            vectors, own = matrix(block["vector"], width), matrix(asked["vector"], width)
            fields = asked.drop_columns(["vector", "sheet", "block"]).to_pylist()
            for at in range(0, len(own), SCORED):
                for anchor, scores in zip(fields[at:at + SCORED], _scores(own[at:at + SCORED], vectors)):
                    kept = choose(anchor, labels, ids, scores, k)
                    found.append(np.stack([np.full(len(kept), anchor["id"]), ids[kept], scores[kept]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "id", "score"])

    return (asked.groupBy("block", "sheet").cogroup(stored.groupBy("block", "sheet"))
            .applyInArrow(compare, "anchor_id long, id long, score long"))


def _same_label(anchor: dict, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    alike = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
    return alike[_best_of_slots(scores[alike], ids[alike], np.zeros(0), k)]


def _other_label(anchor: dict, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    unlike = np.flatnonzero((labels != anchor["label"]) & (scores >= anchor["least"]) & (scores <= anchor["ends"][-1]))
    return unlike[_best_of_slots(scores[unlike], ids[unlike], np.array(anchor["ends"]), k)]


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers); ``anchors`` has the
    ``id`` of rows to mine for.  Scores are inner products, ties go to the smaller id.
    Positives are an anchor's best other rows of its label.  Negatives have another label
    and score from ``percent`` of the positive's score up to all of it, so a positive
    below 0 has none.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any column take no part.  A repeated id counts once, with its
    smallest label and vector; missing components count as 0.  Unknown anchors and
    positives without negatives have no rows, nor have empty tables.
    """
    spark, root = rows.sparkSession, scratch_path(rows.sparkSession, "hard-negatives")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    once = rows.where("id is not null and label is not null and vector is not null").groupBy("id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    rows = stored(once.select("id", "row.*"), "rows")
    asked = stored(rows.join(anchors.select("id"), "id", "left_semi"), "anchors")
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_anchors, width = asked.count(), max(width or 0, 1)

    alike = _meet(asked, rows, n_anchors, n_rows, _same_label, positives, width)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    alike = stored(alike.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    windows = (alike.where("score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.sort_array(F.collect_set("score")).alias("ends"))
               .withColumn("least", F.expr(f"ends[0] * {percent} div 100")))

    unlike = _meet(asked.join(windows, "id"), rows, n_anchors, n_rows, _other_label, negatives, width)
    slot = F.size(F.filter("ends", lambda end: end < F.col("score")))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    slots = (unlike.join(windows.withColumnRenamed("id", "anchor_id"), "anchor_id").withColumn("slot", slot)
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= negatives))
    listed = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), "id"))).alias("listed"))
    end = F.col("positive_score")
    suffix = F.slice(F.filter("listed", lambda x: -x["minus"] <= end), 1, negatives)
    return (alike.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(listed, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(suffix).alias("place", "row"))
            .withColumn("negative_score", -F.col("row.minus")).where(F.col("negative_score") * 100 >= end * percent)
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
                    "positive_score", "negative_score"))
