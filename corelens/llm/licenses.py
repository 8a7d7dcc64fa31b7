"""License notices in texts, found by diagonal voting over pairs of words.

Every pair of neighbouring words of a text is joined to the places where license notices
have it.  A pair votes for its diagonal: the word of the text at which the notice would
begin.  Diagonals next to each other are merged, as a word more or less shifts the rest
of a notice, and count by the share of the notice's pairs that they hold.  All of it runs
as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters between words, once A-Z are lower-cased.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Short phrases that must stand in a text word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Notices of public licenses, by SPDX identifier; at most 63 pairs of words each.
NOTICES = {
    "Released under the MIT License": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "you may not use this file except in compliance with the License": "Apache-2.0",
    "licensed under the GNU General Public License, version 2": "GPL-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "under the terms of the GNU General Public License as published by the Free Software Foundation": "GPL",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
}
#: Diagonals at most this far apart are merged.
SHIFT = 2
#: Least share of a notice's pairs that a match holds; short notices, which may differ in one word alone, must be whole.
COVER = 0.9


def split_words(text):
    """Lower-cased words of a text column; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def templates(spark) -> DataFrame:
    """One row per pair of neighbouring words of every phrase and notice, with its place and the number of pairs."""
    rows = [(i, text, label, text in PHRASES) for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    words = spark.createDataFrame(rows, "template int, notice string, label string, exact boolean").withColumn(
        "words", split_words(F.col("notice")))
    pairs = F.posexplode(F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("a"), F.expr("slice(words, 2, size(words))").alias("b")))
    return (words.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), pairs.alias("place", "pair"))
            .select("template", "label", "exact", "pairs", "place", F.col("pair.a").alias("first"), F.col("pair.b").alias("second"),
                    F.xxhash64("pair.a", "pair.b").alias("hash")))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the license phrases and notices in its whole text.

    Returns ``key``, ``n_words``, ``phrases`` (places where a phrase stands word for
    word), ``first_word`` and ``last_word`` (smallest and largest word, from 0, at which
    one begins), ``phrase_labels``, ``labels`` (with those of notices) and ``score``, the
    largest share of a notice or phrase found.  Null and empty texts have no words and
    score 0; repeated rows each get a row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), split_words(F.col(text)).alias("words"))
    pairs = F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, greatest(size(words), 1))").alias("b")))
    grams = (words.select("row", "key", F.size("words").cast("long").alias("n_words"), pairs.alias("at", "pair"))
             .select("row", "key", "n_words", "at", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"),
                     F.xxhash64("pair.a", "pair.b").alias("hash")))
    # The notices above are a fixed table of some hundred pairs.
    known = F.broadcast(templates(spark))
    same = (grams["hash"] == known["hash"]) & (grams["a"] == known["first"]) & (grams["b"] == known["second"])
    votes = (grams.join(known, same, "left").withColumn("diagonal", F.col("at") - F.col("place"))
             .groupBy("row", "key", "n_words", "template", "label", "exact", "pairs", "diagonal")
             .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("held")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT), F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("match", F.sum("apart").over(along))
              .groupBy("row", "key", "n_words", "template", "label", "exact", "pairs", "match")
              .agg(F.min("diagonal").cast("long").alias("start"), F.bit_or("held").alias("held"))
              .withColumn("cover", F.bit_count("held") / F.col("pairs")))
    phrase = F.col("exact") & (F.col("cover") == 1)
    found = phrase | (~F.col("exact") & (F.col("cover") >= COVER))
    joined = lambda seen: F.array_join(F.array_sort(F.collect_set(F.when(seen, F.col("label")))), ",")
    return (merged.groupBy("row", "key", "n_words").agg(
        F.count_if(phrase).alias("phrases"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"), joined(phrase).alias("phrase_labels"),
        joined(found).alias("labels"), F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score"))
        .drop("row").withColumnRenamed("key", key))
