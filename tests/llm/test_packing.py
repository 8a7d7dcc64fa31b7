from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corelens.llm import packing


def check_layout(rows, capacity):
    """Sequences are filled from 0 without gaps and never beyond their capacity."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packed_pieces_give_back_every_document(odd_docs, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    docs = odd_docs.withColumn("row", F.monotonically_increasing_id()).withColumn("length", F.lit("x"))
    packed = packing.pack(docs.select("doc_id", "row", "text", "length"), path, capacity=512)
    assert packed.columns == ["doc_id", "row", "piece", "tokens", "start", "length", "sequence_id", "offset"]
    rows = packed.collect()
    sequences = check_layout(rows, 512)
    assert sequences == -(-sum(r["length"] for r in rows) // 512)
    library, found = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: (r["row"], r["piece"])):
        ids = found.setdefault(r["row"], [])
        assert r["start"] == len(ids) == 512 * r["piece"]
        ids.extend(np.frombuffer(r["tokens"], "<u4").tolist())
        assert 4 * r["length"] == len(r["tokens"])
    want = sorted(library.encode(text or "", add_special_tokens=False).ids + [0] for _, text, *_ in odd_rows)
    assert sorted(found.values()) == want


def test_sequences_are_hardly_more_than_the_tokens_need():
    lengths = np.random.default_rng(3).integers(1, 900, 3000)
    sequence, offset = packing.sum_of_squares(lengths, 1000)
    rows = [dict(sequence_id=s, offset=o, length=n) for s, o, n in zip(sequence, offset, lengths)]
    assert check_layout(rows, 1000) <= 1.005 * lengths.sum() / 1000


def test_empty_table(no_docs, tokenizer_dir):
    assert packing.pack(no_docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0


def test_every_placement_makes_the_sum_of_squares_smallest():
    r = np.random.default_rng(6)
    lengths = r.integers(1, 40, 400)
    sequence, offset = packing.sum_of_squares(lengths, 40)
    gaps = {}
    for i in np.argsort(-lengths, kind="stable"):
        size = lengths[i]
        total = lambda g: sum(n * n for k, n in Counter(g).items() if k)
        room = {s: g for s, g in gaps.items() if g >= size}
        after = {s: total([*(x for k, x in gaps.items() if k != s), g - size]) for s, g in room.items()}
        chosen = sequence[i]
        assert (chosen in room and after[chosen] == min(after.values())) if room else chosen not in gaps
        gaps[chosen] = gaps.get(chosen, 40) - size
        assert offset[i] + size + gaps[chosen] == 40
