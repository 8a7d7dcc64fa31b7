"""Quality rules from how a public vocabulary takes a text apart.

Text that a vocabulary was made for needs few tokens: measured are characters per token,
the share of tokens that stand for single bytes, and how evenly tokens are used.  Each
language has its own rejection bands around the middle of its documents; for the even use
of tokens, of its documents of like length, as long texts repeat more tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corelens.llm.hotkeys import look_up
from corelens.llm.texts import (Lexicon, Runs, Texts, cut_runs, find_runs, hash_runs, mix, read_texts, slices, spans,
                                 word_classes)
from corelens.session import scratch_path

WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens")
#: Half-width of a band: this many interquartile ranges, and a share of the middle that shrinks with the text's length.
RANGES, SHORT = 4.0, 0.8


class PieceEncoder:
    """Piece ids of distinct words, each encoded by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.get_piece_size())])

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        found = self.processor.encode([w.decode() for w in words], num_threads=1)
        counts = [len(ids) for ids in found]
        return np.fromiter((i for ids in found for i in ids), np.int32, sum(counts)), counts


@lru_cache(maxsize=2)
def _lexicon(path: str) -> Lexicon:
    return Lexicon(PieceEncoder(path))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it stands elsewhere too, and whether it stands earlier."""
    distinct, first, back, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[back] > 1, later


def _entropy(text: np.ndarray, ids: np.ndarray, n: int, vocabulary: int) -> np.ndarray:
    """Entropy of each text's tokens as a share of the most that its length allows."""
    pairs, count = np.unique(text * vocabulary + ids, return_counts=True)
    total = np.bincount(text, minlength=n)
    part = count / total[pairs // vocabulary]
    bits = np.bincount(pairs // vocabulary, -part * np.log2(part), n)
    return np.where(total > 1, bits / np.log2(np.clip(total, 2, 1000)), 1.0)


def _measure(column: pa.Array, path: str) -> pa.Array:
    lexicon, rows, evenness = _lexicon(path), [], []
    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for part in slices(column):
        texts: Texts = read_texts(part)
        n, words = len(texts), find_runs(texts, word_classes())
        per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[texts.offsets])
        starts = (texts.data & 0xC0) != 0x80
        in_words = starts & (word_classes()[texts.data] > 0)
        n_words = np.bincount(words.text, minlength=n)

        lines = cut_runs(texts, word_classes(b"\n")[texts.data])
        held = np.append(0, np.cumsum(in_words))
        full = held[lines.end] > held[lines.start]
        lines = Runs(lines.start[full], lines.end[full], lines.text[full])
        copied = _repeated(mix(hash_runs(texts.data, lines) + lines.text.astype(np.uint64)))[1]

        hashes, last = hash_runs(texts.data, words), (np.cumsum(n_words) - 1)[words.text]
        at = np.flatnonzero(np.arange(len(hashes)) + WINDOW - 1 <= last)
        code = mix(words.text[at].astype(np.uint64))
        for k in range(WINDOW):
            code = mix(code + hashes[at + k])
        found = at[_repeated(code)[0]]
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, found, 1)
        np.subtract.at(cover, found + WINDOW, 1)
        repeats = np.bincount(words.text, np.cumsum(cover)[:-1] > 0, n)

        start, length = lexicon.find(texts.data, words)
        ids, owner = lexicon.ids[spans(start, length)], np.repeat(words.text, length)
        is_byte = lexicon.encode.is_byte
        rows.append(np.stack([n_words, per_text(in_words), per_text(symbol[texts.data]), np.bincount(lines.text, copied, n),
                              repeats, np.bincount(owner, minlength=n), np.bincount(owner, is_byte[ids], n)]).astype(np.int64))
        evenness.append(_entropy(owner, ids, n, len(is_byte)))
    table = np.concatenate(rows, axis=1) if rows else np.zeros((len(COUNTS), 0), np.int64)
    even = np.concatenate(evenness) if evenness else np.zeros(0)
    return pa.StructArray.from_arrays([*map(pa.array, table), pa.array(even, pa.float64())], [*COUNTS, "token_entropy"])


def measures(text: Column, vocabulary: str) -> Column:
    """Counts and token measures of a text as a struct; null is an empty text."""
    def measure(column: pa.Array) -> pa.Array:
        return _measure(column, vocabulary)

    kinds = ", ".join([*(f"{c} long" for c in COUNTS), "token_entropy double"])
    return F.arrow_udf(measure, f"struct<{kinds.replace(' long', ': long').replace(' double', ': double')}>").asNondeterministic()(text)


def judge(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: its key, counts, token measures, ``base_failed`` and ``kept``.

    A text fails the base rules with under 10 words, or if over a fifth of its words
    stand in repeated five-word windows.  Others are kept while all token measures lie
    in the bands of their language.  Null languages form a group of their own; null and
    empty texts fail; repeated rows each get a row; an empty table gives an empty result.
    """
    path = scratch_path(docs.sparkSession, "fertility")
    (docs.select(F.col(key).alias("key"), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("group"),
                 measures(F.col(text), vocabulary).alias("m")).select("key", "group", "m.*").write.parquet(path))
    rows = docs.sparkSession.read.parquet(path).withColumns({
        "chars_per_token": F.col("word_chars") / F.greatest("n_tokens", F.lit(1)),
        "byte_share": F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1)),
        "length_class": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))})
    judged = ["chars_per_token", "byte_share", "token_entropy"]
    quartiles = lambda c: F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_q")
    sound = rows.where("not base_failed")
    by_group = sound.groupBy("group").agg(quartiles("chars_per_token"), quartiles("byte_share"))
    by_length = sound.groupBy("group", "length_class").agg(quartiles("token_entropy"))
    inside = F.lit(True)
    for c, floor in zip(judged, (0.1, 0.1, 0.04)):
        q = F.col(f"{c}_q")
        width = RANGES * (q[2] - q[0]) + (floor + SHORT / F.sqrt(F.greatest("n_tokens", F.lit(1)))) * F.greatest(q[1], F.lit(0.5))
        # Few byte tokens and an even use of tokens are never a fault.
        inside &= {"chars_per_token": F.abs(F.col(c) - q[1]), "byte_share": F.col(c) - q[1], "token_entropy": q[1] - F.col(c)}[c] <= width
    bands = (rows.groupBy("group", "length_class").agg(F.count("*").alias("rows"))
             .join(by_group, "group", "left").join(by_length, ["group", "length_class"], "left"))
    bands.write.parquet(f"{path}-bands")
    judged_rows = look_up(rows, docs.sparkSession.read.parquet(f"{path}-bands"), ["group", "length_class"], "rows")
    return (judged_rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select(F.col("key").alias(key), *COUNTS[:5], "base_failed", "kept", *COUNTS[5:], *judged))
