"""Exact top-k search by inner product, with a vector-approximation file.

Every component of a stored vector is reduced to one of 16 cells.  The cells alone bound
a vector's score with a query from above and below, so a search scans the small cells of
all vectors and reads exact vectors only in the order of their bounds, until no unread
one can change the result (Weber, Schek and Blott, "A quantitative analysis and
performance study for similarity-search methods in high-dimensional spaces").
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16
#: Stored vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: Exact vectors read between two looks at the bounds.
STEP = 32


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    lengths, flat = np.asarray(column.value_lengths()), column.flatten().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class ApproximationFile:
    """Cells of a block of vectors, with the bounds of each cell per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.exact, back = np.unique(vectors[order], axis=0, return_inverse=True)
        # Of equal vectors only the k + 1 smallest ids can be among the k best of a query that isn't one of them.
        by_vector = np.argsort(back.ravel(), kind="stable")
        first = np.searchsorted(back.ravel()[by_vector], np.arange(len(self.exact)))
        self.ids = [ids[order][by_vector[a:min(b, a + k + 1)]] for a, b in zip(first, np.append(first[1:], len(ids)))]
        low, high = self.exact.min(0), self.exact.max(0)
        width = np.maximum((high - low) / CELLS, 1e-9)
        self.cells = np.minimum((self.exact - low) / width, CELLS - 1).astype(np.uint8)
        self.lower, self.upper = (np.stack([np.floor(low + c * width) for c in range(CELLS)]),
                                  np.stack([np.ceil(low + (c + 1) * width) for c in range(CELLS)]))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that the cells allow for each query and vector."""
        dims = np.arange(self.cells.shape[1])
        lower, upper = self.lower[self.cells, dims], self.upper[self.cells, dims]
        plus, minus = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        slack = 1e-9 * (np.abs(queries).astype(float) @ np.maximum(np.abs(lower), np.abs(upper)).max(0))[:, None]
        return plus @ lower.T + minus @ upper.T - slack, plus @ upper.T + minus @ lower.T + slack

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query id, id, score) of the k best of this block for each query, its own id left out."""
        found = []
        for at in range(0, len(queries), 256):
            least, most = self.bounds(queries[at:at + 256])
            # One vector may be the query's own, so k + 1 lower bounds make a sure threshold.
            sure = np.partition(least, -k - 1, axis=1)[:, -k - 1] if least.shape[1] > k else np.full(len(least), -np.inf)
            for q, own in enumerate(query_ids[at:at + 256]):
                open_ = np.flatnonzero(most[q] >= sure[q])
                open_ = open_[np.argsort(-most[q, open_])]
                best: list[tuple[int, int]] = []
                for i in range(0, len(open_), STEP):
                    if len(best) == k and -best[-1][0] > most[q, open_[i]]:
                        break
                    rows = open_[i:i + STEP]
                    scores = self.exact[rows] @ queries[at + q]
                    best = sorted(best + [(-int(s), int(x)) for s, r in zip(scores, rows) for x in self.ids[r] if x != own])[:k]
                found += [(int(own), x, -s) for s, x in best]
        return found


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both tables hold ``id`` and ``vector`` (whole numbers).  Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id.  A vector never
    answers the query of its own id.  Rows with a null id or vector take no part, a
    repeated id counts once, missing components count as 0, and a query without other
    vectors has no rows.
    """
    once = lambda df: df.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    vectors, queries = once(vectors), once(queries)
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(size[1] or 0, asked[1] or 0, 1)
    blocks, sheets = max(1, -(-size[0] // BLOCK_VECTORS)), max(1, -(-asked[0] // BLOCK_QUERIES))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.withColumn("block", part(blocks)).withColumn("sheet", every(sheets))
    asked = queries.withColumn("sheet", part(sheets)).withColumn("block", every(blocks))

    def scan(questions: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if len(questions) and len(block):
            file = ApproximationFile(block["id"].to_numpy(), matrix(block["vector"], width), k)
            rows = file.search(questions["id"].to_numpy(), matrix(questions["vector"], width), k)
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.table([pa.array(c) for c in columns], ["query_id", "id", "score"])

    found = (asked.groupBy("block", "sheet").cogroup(stored.groupBy("block", "sheet"))
             .applyInArrow(scan, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
