import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corelens.llm import neardup
from corelens.llm.components import components
from tests.llm.conftest import invented


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts):
    """Classes by comparing all pairs."""
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if texts[i] == texts[j] or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((label[i], label[j]))
            label = [a if x == b else x for x in label]
    return label


def test_classes_equal_a_comparison_of_all_pairs(spark):
    r, texts = np.random.default_rng(5), []
    passage = invented(99, 60)
    for k in range(12):
        base = invented(k, int(r.integers(30, 400))).split(" ")
        for edits in (0, 0, 1, 2, 4, 12):
            copy = list(base)
            for at in r.integers(0, len(copy), edits):
                copy[at] = f"edit{r.integers(1000)}"
            texts.append(" ".join(copy))
        texts.append(passage + " " + invented(500 + k, 60))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: x["class_id"] for x in neardup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_classes(texts)


def edited(words, edits, r):
    copy = list(words)
    for at in r.choice(np.arange(5, len(copy) - 5, 6), edits, replace=False):
        copy[at] = f"edit{r.integers(10**9)}"
    return copy


def test_large_groups_whose_copies_are_unlike_each_other(spark):
    r = np.random.default_rng(3)
    original, version, texts = invented(1, 204).split(" "), invented(2, 204).split(" "), []
    copies = [edited(original, 3, r) for _ in range(300)]
    texts += copies[:150] + [original] + copies[150:]
    for _ in range(60):
        texts.append(version)
        version = edited(version, 3, r)
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: x["class_id"] for x in neardup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [0] * 301 + [301] * 60


def test_every_similar_pair_of_a_crowd_is_joined(spark):
    r, n = np.random.default_rng(4), 400
    texts = [invented(k, 104).split(" ") for k in range(n)]
    for a in range(0, n, 4):
        texts[a + 1] = edited(texts[a], 1, r)
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame([(1, k, min(k, 200), texts[k]) for k in range(n)], "key long, id long, component long, text string")
    registers = neardup._sign(pa.array(texts)).field("registers").to_pylist()
    rows = docs.select("key", "id", "component")
    found = neardup._crowd_links(rows, neardup._crowds(rows), spark.createDataFrame(
        list(enumerate(registers)), "id long, registers binary"), docs.select("id", "text"), 0.8).distinct().collect()
    assert sorted((x["a"], x["b"]) for x in found) == [(a, a + 1) for a in range(0, 200, 4)]


def test_odd_rows(odd_docs, no_docs):
    found = {x["doc_id"]: (x["class_id"], x["copies"]) for x in neardup.near_duplicates(odd_docs).collect()}
    assert found == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1), 8: (8, 1), 9: (9, 2)}
    assert neardup.near_duplicates(no_docs).count() == 0


def test_registers_agree_as_often_as_texts_are_alike():
    both, own = np.arange(1, 701, dtype=np.uint64), np.arange(1000, 1300, dtype=np.uint64)
    n = 40
    agree = []
    for k in range(n):
        a = neardup.mix(np.concatenate([both, own[:150]]) + np.uint64(10_000 * k))
        b = neardup.mix(np.concatenate([both, own[150:]]) + np.uint64(10_000 * k))
        signed = neardup.signatures(np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)]), 2)
        agree.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(agree) - 0.7) < 0.03


def test_a_repeated_line_does_not_change_how_often_registers_agree():
    agree = []
    for k in range(40):
        both, line = (neardup.mix(np.arange(a, b, dtype=np.uint64) + np.uint64(10_000 * k)) for a, b in ((1, 201), (1000, 1030)))
        code = np.concatenate([both, both, np.tile(line, 100)])
        signed = neardup.signatures(code, np.repeat([0, 1], [len(both), len(code) - len(both)]), 2)
        agree.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(agree) - 200 / 230) < 0.03


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(5, k) for k in range(6, 60)] + [(7, 7), (70, 70)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{k: 5 for k in range(5, 60)}}


def test_a_filter_on_the_agreement_of_signatures_runs_python_once(spark):
    """Two Python steps in a task are two workers, each with its own memory."""
    pairs = spark.createDataFrame([(bytes(neardup.REGISTERS), bytes(neardup.REGISTERS)),
                                   (bytes(neardup.REGISTERS), bytes([1] * neardup.REGISTERS))], "a binary, b binary")
    found = pairs.select(neardup.agreement(F.col("a"), F.col("b")).alias("agreement")).where("agreement >= 0.6")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["agreement"] for r in found.collect()] == [1]
