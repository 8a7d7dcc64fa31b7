"""SentencePiece encoding and decoding with a Viterbi search over many words at once.

A text is split before its spaces, where no piece runs on.  Distinct words of equal
length, or nearly so for long ones, advance together byte by byte: the hashes of all substrings that end there are
looked up among the sorted hashes of the vocabulary, and the best way to reach the byte
is kept as a back pointer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corelens.llm.texts import Lexicon, PrefixHashes, Runs, Texts, cut_runs, hash_runs, read_texts, slices, spans

SPACE = "▁"
#: How much less likely a byte piece is than the least likely other piece.
BYTE_PENALTY = 10.0
#: Bytes up to which only words of the very same length advance together.
LONG = 32
#: Cells of the tables that are alive while words of one length are searched.
CELLS = 1 << 20


class Pieces:
    """A vocabulary: pieces by hash for encoding, and their bytes by id for decoding."""

    def __init__(self, pieces: list[str], scores: np.ndarray, byte_ids: np.ndarray, skip: set[int] = frozenset()):
        """``byte_ids[b]`` is the piece of byte ``b``; ids in ``skip`` are never produced and decode to nothing."""
        if any(SPACE in p.lstrip(SPACE) for i, p in enumerate(pieces) if i not in skip):
            raise ValueError("the vocabulary has pieces that run on over a space")
        raw = [b"" if i in skip else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in enumerate(byte_ids):
            raw[i] = bytes([byte])
        self.length = np.array([len(r) for r in raw])
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        plain = np.setdiff1d(np.flatnonzero(self.length), byte_ids)
        keys = hash_runs(self.data, Runs(self.start, self.start + self.length, self.start))[plain]
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], plain[order], np.asarray(scores, float)[plain[order]]
        self.lengths = np.unique(self.length[plain])
        self.byte_ids, self.byte_score = np.asarray(byte_ids), self.scores.min() - BYTE_PENALTY
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file.

        A vocabulary made by merges ranks its pieces instead of giving log probabilities;
        by Zipf's law the piece of rank r then counts as -log(r + 2).
        """
        from sentencepiece import SentencePieceProcessor

        p = SentencePieceProcessor(model_file=path)
        n = p.get_piece_size()
        scores = np.array([p.get_score(i) for i in range(n)])
        byte_ids = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        skip = {i for i in range(n) if p.is_control(i) or p.is_unknown(i) or p.is_unused(i)}
        plain = np.setdiff1d(np.arange(n), [*byte_ids, *skip])
        if np.array_equal(scores[plain], -np.arange(len(plain))):
            scores[plain] = -np.log(np.arange(len(plain)) + 2)
        return cls([p.id_to_piece(i) for i in range(n)], scores, byte_ids, skip)

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of each substring; those outside the vocabulary score minus infinity."""
        score, found = np.full(hashes.shape, -np.inf), np.zeros(hashes.shape, np.int32)
        maybe = self.seen[hashes >> np.uint64(44)]
        some = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        match = self.keys[at] == some
        score[maybe] = np.where(match, self.scores[at], -np.inf)
        found[maybe] = self.ids[at]
        return score, found

    def search(self, words: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of words that advance together: all ids, and how many each word has.

        Every row holds the bytes of a word, and after its ``length`` any others.
        """
        n, size = words.shape
        hashes = PrefixHashes(words.ravel())
        best, piece, back = np.zeros((size + 1, n)), np.zeros((size + 1, n), np.int32), np.ones((size + 1, n), np.int32)
        begin = np.arange(n) * size
        for end in range(1, size + 1):
            best[end], piece[end] = best[end - 1] + self.byte_score, self.byte_ids[words[:, end - 1]]
            lengths = self.lengths[self.lengths <= end]
            if not len(lengths):
                continue
            score, ids = self._probe(hashes(begin + end - lengths[:, None], np.broadcast_to(begin + end, (len(lengths), n))))
            total = score + best[end - lengths]
            top = total.argmax(0)
            chosen, every = total[top, np.arange(n)], np.arange(n)
            better = chosen > best[end]
            best[end][better], piece[end][better] = chosen[better], ids[top, every][better]
            back[end][better] = lengths[top][better]
        at, out, count = length.copy(), np.zeros((n, size), np.int32), np.zeros(n, np.int64)
        active = np.arange(n)
        while len(active):
            count[active] += 1
            out[active, size - count[active]] = piece[at[active], active]
            at[active] -= back[at[active], active]
            active = active[at[active] > 0]
        return out[np.arange(size) >= size - count[:, None]], count

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, as a lexicon asks for them."""
        size = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        start, counts, parts, owners = np.cumsum(size) - size, np.zeros(len(words), np.int64), [], []
        # Longer words are rare, so those of about equal length go together.
        step = 1 << np.maximum(np.frexp(size / LONG)[1], 0)
        padded = -(-size // step) * step
        for length in np.unique(padded):
            same = np.flatnonzero(padded == length)
            for i in range(0, len(same), max(1, CELLS // int(length * 32))):
                some = same[i:i + max(1, CELLS // int(length * 32))]
                at = np.minimum(start[some][:, None] + np.arange(length), len(data) - 1)
                ids, counts[some] = self.search(data[at], size[some])
                parts.append(ids)
                owners.append(np.repeat(some, counts[some]))
        order = np.argsort(np.concatenate(owners), kind="stable")
        return np.concatenate(parts)[order], counts


@lru_cache(maxsize=2)
def _lexicon(path: str) -> Lexicon:
    return Lexicon(Pieces.load(path))


def _with_space(texts: Texts) -> Texts:
    """Every text that isn't empty behind one more space, as the vocabulary expects its first word."""
    full = np.diff(texts.offsets) > 0
    return Texts(np.insert(texts.data, texts.offsets[:-1][full], ord(" ")), texts.offsets + np.append(0, np.cumsum(full)))


def encode_texts(column: pa.Array, lexicon: Lexicon) -> pa.Array:
    out = []
    for part in slices(column):
        texts = _with_space(read_texts(part))
        space = texts.data == ord(" ")
        opens = space & ~np.append(False, space[:-1]) if len(space) else space
        runs = cut_runs(texts, 1 + np.cumsum(opens))
        start, length = lexicon.find(texts.data, runs)
        counts = np.bincount(runs.text, length, len(texts)).astype(np.int32)
        out.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), lexicon.ids[spans(start, length)]))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def decode_ids(column: pa.Array, pieces: Pieces) -> pa.Array:
    ids, counts = column.flatten().to_numpy(zero_copy_only=False), np.nan_to_num(np.asarray(column.value_lengths().fill_null(0)))
    length = pieces.length[ids] if len(ids) else np.zeros(0, np.int64)
    data = pieces.data[spans(pieces.start[ids], length)] if len(ids) else np.zeros(0, np.uint8)
    ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts)).astype(np.int64)]
    full = np.diff(ends) > 0
    first = ends[:-1][full]
    data = np.delete(data, first[data[first] == ord(" ")])
    ends = ends - np.append(0, np.cumsum(full))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.large_string())


def encode(text: Column, vocabulary: str) -> Column:
    """Piece ids of a text; null and empty texts have none."""
    def run(column: pa.Array) -> pa.Array:
        return encode_texts(column, _lexicon(vocabulary))

    return F.arrow_udf(run, T.ArrayType(T.IntegerType())).asNondeterministic()(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of piece ids, byte for byte what was encoded; null gives an empty text."""
    def run(column: pa.Array) -> pa.Array:
        return decode_ids(column, _lexicon(vocabulary).encode).cast(pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """``ids`` of a text, and ``same_text``: whether they decode to the very same bytes.  Null is an empty text."""
    def run(column: pa.Array) -> pa.Array:
        lexicon, ids, same = _lexicon(vocabulary), [], []
        for part in slices(column):
            ids.append(encode_texts(part, lexicon))
            same.append(pc.equal(decode_ids(ids[-1], lexicon.encode), pc.fill_null(part, "").cast(pa.large_string())))
        ids, same = pa.chunked_array(ids, pa.list_(pa.int32())), pa.chunked_array(same, pa.bool_())
        return pa.StructArray.from_arrays([ids.combine_chunks(), same.combine_chunks()], ["ids", "same_text"])

    return F.arrow_udf(run, "ids array<int>, same_text boolean").asNondeterministic()(text)
