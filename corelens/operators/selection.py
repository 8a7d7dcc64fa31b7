"""Selection of raw series by label matchers, as filters that reach the table scan."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("site", "namespace", "pod", "exported_pod", "instance")
_PLAIN = re.compile(r"[\w:/ -]*")


def _pattern(label: Column, pattern: str) -> Column:
    """Whether a whole label matches a regular expression.

    Storage can't evaluate patterns.  So a pattern that only lists plain texts, or begins
    with one, also brings a comparison that a scan can use to skip data.
    """
    whole = F.coalesce(label, F.lit("")).rlike(rf"\A(?:{pattern})\z")
    choices = pattern.split("|")
    if all(c and _PLAIN.fullmatch(c) for c in choices):
        return label.isin(*choices)
    start = _PLAIN.match(pattern).group()
    if pattern[len(start):len(start) + 1] in ("*", "?", "{"):
        start = start[:-1]
    return whole & label.startswith(start) if start and "|" not in pattern else whole


def matches(label: str, operator: str, text: str) -> Column:
    """One label matcher: ``=`` and ``!=`` compare the whole text, ``=~`` and ``!~`` a pattern for all of it.

    A null label counts as the empty text.
    """
    if label not in LABELS:
        raise ValueError(f"unknown label {label!r}; there are {', '.join(LABELS)}")
    column = F.col(label)
    if operator == "=":
        return column == text if text else column.isNull() | (column == "")
    if operator == "!=":
        return column.isNull() | (column != text) if text else column.isNotNull() & (column != "")
    if operator == "=~":
        return _pattern(column, text)
    if operator == "!~":
        return ~F.coalesce(_pattern(column, text), F.lit(False))
    raise ValueError(f"unknown operator {operator!r}; there are =, !=, =~ and !~")


def select_series(samples: DataFrame, metric_name: str, matchers: list[tuple[str, str, str]] = (),
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows of one metric whose labels satisfy all matchers, from ``start`` to ``end`` (both included)."""
    found = samples.filter(F.col("metric_name") == metric_name)
    for matcher in matchers:
        found = found.filter(matches(*matcher))
    if start is not None:
        found = found.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        found = found.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    return found
