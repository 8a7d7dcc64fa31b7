"""Packing of documents into training sequences of a fixed length.

Documents become token ids, long ones are cut into pieces, and pieces share sequences.
The place of a piece is chosen by the sum-of-squares rule (Csirik, Johnson, Kenyon,
Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing"): of all open
sequences that can take it, it goes to the one after which the squared counts of open
sequences per residual gap add up to the least.  Pieces come longest first, and a new
sequence opens only when no open one has room, which leaves hardly more
sequences than the tokens themselves need.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corelens.llm.texts import (WHITE_SPACE, Lexicon, Runs, Texts, cut_runs, find_runs, lower_ascii, read_texts,
                                 slices, spans, word_classes)

CAPACITY = 2048
#: Text bytes whose pieces are packed by one task.
BLOCK_BYTES = 16 << 20
#: A symbol that is a single token of the word vocabulary, set between words that are encoded together.
MARK = "•"


def token_words(texts: Texts) -> Runs:
    """Cut texts where the word vocabulary's tokens can never run on.

    Tokens don't cross white space, nor a border between letters, digits and symbols.
    Words with an apostrophe (contractions), a "<" (special tokens) or characters
    beyond Latin-1 letters stay whole, as their inner borders depend on more.
    """
    data = texts.data
    kind = np.full(256, 3, np.uint8)
    kind[list(WHITE_SPACE)] = 0
    kind[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 256)]] = 1
    kind[ord("0"):ord("9") + 1] = 2
    odd = np.isin(np.arange(256), [ord("'"), ord("<"), *(b for b in range(0x80, 256) if b != 0xC3)])[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    odd[after] = (data[after] == 0x97) | (data[after] == 0xB7)
    if not odd.any():
        return find_runs(texts, kind)
    words = find_runs(texts, word_classes())
    seen = np.append(0, np.cumsum(odd))
    whole = seen[words.end] > seen[words.start]
    kinds = kind[data]
    kinds[spans(words.start[whole], (words.end - words.start)[whole])] = 4
    return cut_runs(texts, kinds)


class WordEncoder:
    """Ids of distinct words under a word-level vocabulary file, many words per call."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = self._ids(MARK)
        self.mark = ids[0] if len(ids) == 1 else None

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        mark, ids, counts = MARK.encode(), [], []
        for i in range(0, len(words), 1000):
            some = words[i:i + 1000]
            together = b" ".join(w + b" " + mark for w in some)
            if self.mark is None or together.count(mark) > len(some):
                for found in (self._ids(w.decode()) for w in some):
                    ids.append(found)
                    counts.append([len(found)])
                continue
            found = self._ids(together.decode())
            is_mark = found == self.mark
            counts.append(np.diff(np.flatnonzero(is_mark), prepend=-1) - 1)
            ids.append(found[~is_mark])
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=2)
def _lexicon(path: str) -> Lexicon:
    return Lexicon(WordEncoder(path))


def _pieces(column: pa.Array, path: str, capacity: int, end_id: int) -> pa.Array:
    """Ids of each text, then the end id, cut into runs of at most ``capacity``."""
    lexicon, out = _lexicon(path), []
    for part in slices(column):
        texts = read_texts(part)
        texts.data = lower_ascii()[texts.data]
        runs = token_words(texts)
        start, length = lexicon.find(texts.data, runs)
        per_text = np.bincount(runs.text, length, len(texts)).astype(np.int64) + 1
        stop = np.cumsum(per_text)
        ids = np.full(int(stop[-1]), end_id, np.uint32)
        word = np.ones(len(ids), bool)
        word[stop - 1] = False
        ids[word] = lexicon.ids[spans(start, length)]
        n = -(-per_text // capacity)
        first = np.repeat(stop - per_text, n) + capacity * spans(np.zeros(len(n), np.int64), n)
        edges = np.append(first, len(ids)).astype(np.int64) * 4
        if edges[-1] < 2**31:
            pieces = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])
        else:
            pieces = pa.array([ids[a // 4:b // 4].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        out.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pieces))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.binary()))


def token_pieces(text: Column, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0) -> Column:
    """Token ids of a text, cut to sequence length, as an array of binary values.

    Each value holds little-endian unsigned 32-bit ids.  Null is an empty text, which
    still has its end id.
    """
    def cut(column: pa.Array) -> pa.Array:
        return _pieces(column, vocabulary, capacity, end_id)

    return F.arrow_udf(cut, T.ArrayType(T.BinaryType())).asNondeterministic()(text)


def sum_of_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length; longest first, any sequence with room before a new one."""
    count = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        left = np.flatnonzero(count[size:capacity])
        if len(left):
            # Moving one sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1);
            # one that becomes full leaves the sum, which changes it by 1 - 2 * count[g].
            change = np.where(left > 0, 2 * count[left] + 2, 1) - 2 * count[left + size]
            gap = int(left[np.argmin(change)]) + size
            chosen = waiting[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            waiting[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def pack(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = CAPACITY, end_id: int = 0,
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the other columns of the document, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (its place there).  Columns of
    the input with these names are replaced.  Only documents longer than a sequence are
    cut.  Null and empty texts are packed as their end id alone; repeated rows are
    packed as often as they come; an empty table gives an empty result.

    Pieces are dealt evenly to blocks of about ``block_bytes`` of text, whatever their
    source, key or text, and each block is packed by one task.
    """
    total = docs.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    blocks = max(1, -(-((total[0] or 0) + total[1]) // block_bytes))
    made = ["piece", "start", "length", "tokens", "sequence_id", "offset", "block"]
    others = [c for c in docs.columns if c != text and c not in made]
    pieces = (docs.select(*others, token_pieces(F.col(text), vocabulary, capacity, end_id).alias("tokens"))
              .select(*others, F.posexplode("tokens").alias("piece", "tokens"))
              .withColumn("start", F.col("piece").cast("long") * capacity)
              .withColumn("length", (F.octet_length("tokens") / 4).cast("long"))
              .withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))))

    schema = T.StructType([*(f for f in pieces.schema if f.name != "block"),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table["length"].to_numpy(), capacity)
        return (table.drop_columns(["block"])
                .append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    return pieces.groupBy("block").applyInArrow(place, schema)
