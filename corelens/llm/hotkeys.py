"""Joins with a table of one row per key when a few keys may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more than this share of all rows, so there are fewer than 2,000 hot keys.
HOT = 1 / 2000


def look_up(rows: DataFrame, table: DataFrame, key: str | list[str], count: str) -> DataFrame:
    """Add to each row the columns of ``table`` for its key; all keys are there, once.

    ``count`` is the column of ``table`` that holds the number of rows of each key.  The
    rows of hot keys stay where they are and get their values from a broadcast table;
    all others are shuffled by key.  Both tables are read twice, so store them before.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = table.where(F.col(count) > total * HOT)
    few = F.broadcast(hot.select(key))
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(few, key, "left_anti").join(table.where(F.col(count) <= total * HOT), key)))
