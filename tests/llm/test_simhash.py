from itertools import combinations

import numpy as np
import pytest
import xxhash

from corelens.llm import simhash


def reference_print(text):
    """One text at a time, with plain Python integers."""
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_components(prints):
    """Smallest id that each id reaches, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in prints}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints_equal_plain_ones(spark, odd_docs, odd_rows, no_docs):
    found = simhash.similar_documents(odd_docs.withColumnRenamed("source", "component")).collect()
    expected = {r[0]: reference_print(r[1]) for r in odd_rows}
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == expected
    assert {r["doc_id"]: r["component_id"] for r in found} == reference_components(expected)
    assert simhash.similar_documents(no_docs).count() == 0
    nameless = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "d e f g")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["component_id"]) for r in simhash.similar_documents(nameless).collect()) == [(3, 3), (3, 3)]


@pytest.mark.parametrize("crowd", [0, 5, 64])
def test_links_join_what_all_pairs_join(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    r, prints = np.random.default_rng(3), {0, 2**64 - 1, 2**63}
    for _ in range(25):
        centre = int(r.integers(0, 2**63)) * 2 + 1
        for _ in range(12):
            prints.add(centre ^ sum(1 << int(b) for b in set(r.integers(0, 64, r.integers(0, 4)))))
            prints.add(centre ^ sum(1 << int(b) for b in set(r.integers(0, 8, 4))))
    signed_prints = {signed(p): p for p in prints}
    links = simhash.close_prints(spark.createDataFrame([(p,) for p in signed_prints], "print long")).collect()
    assert all((signed_prints[a] ^ signed_prints[b]).bit_count() <= 2 for a, b in links)
    groups = {p: p for p in signed_prints}
    for a, b in links:
        x, y = sorted((groups[a], groups[b]))
        groups = {p: x if g == y else g for p, g in groups.items()}
    assert groups == reference_components(signed_prints)
