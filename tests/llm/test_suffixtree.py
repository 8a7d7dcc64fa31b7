import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corelens.llm import suffixtree, unigrams
from tests.llm.conftest import invented


def test_contexts_predict_unseen_text_better_than_byte_counts(spark):
    docs = spark.createDataFrame([(k, invented(k, 300), k % 5 > 0) for k in range(200)], "doc_id long, text string, train boolean")
    grams = suffixtree.frequent_contexts(docs.where("train"))
    tree, bytes_alone = (suffixtree.SuffixTree.grow(*(table[c].to_numpy() for c in ("length", "gram", "n")))
                         for table in (grams.toArrow(), grams.where("length = 0").toArrow()))
    for model in (tree, bytes_alone):
        unseen = 257 - model.after.shape[1]
        assert np.allclose((10.0 ** model.log10[:, :-1]).sum(1) + 10.0 ** model.log10[:, -1] * unseen, 1, atol=1e-4)
    rows = docs.where("not train").select(suffixtree.log_probability(spark, F.col("text"), tree).alias("tree"),
                                          suffixtree.log_probability(spark, F.col("text"), bytes_alone).alias("bytes")).collect()
    assert len(rows) == 40 and all(r["tree"] > 0.7 * r["bytes"] for r in rows)


def test_longest_context_in_the_tree_decides(spark):
    texts = [invented(k, 100) for k in range(30)]
    model = suffixtree.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    contexts = {(): 0}
    paths = [((), 0)]
    while paths:  # every state is reached by reading its own context
        context, state = paths.pop()
        for symbol, after in enumerate(model.after[state][:-1]):
            if after not in contexts.values():
                contexts[(*context, symbol)] = after
                paths.append(((*context, symbol), after))
    stream = suffixtree.read_stream(pa.array(texts[:2] + [None, "ZZ é"]))
    found = model.score(stream, lane=37)
    for i, (a, b) in enumerate(zip(stream.offsets, stream.offsets[1:])):
        state, total = 0, 0.0
        for at in range(a, b):
            symbol = model.symbol[stream.data[at]]
            total += model.log10[state, symbol] if at - a >= suffixtree.DEPTH else 0
            state = model.after[state, symbol]
        assert math.isclose(total, found[i], rel_tol=1e-5)


def test_word_scores_equal_a_slow_count(spark, odd_rows, no_docs):
    rows = [(k, text, k % 3 > 0) for k, (_, text, *_) in enumerate(odd_rows)] + [(20, "a A b\x0bb c", True), (21, "a zz", False)]
    found = {r["doc_id"]: r for r in unigrams.word_scores(
        spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train").collect()}
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {k: [*(text or "").translate(low).encode().split(), None] for k, text, _ in rows}
    count = Counter(t for k, _, train in rows if train for t in tokens[k])
    n, v = sum(count.values()), len(count)
    for k, words in tokens.items():
        r = found[k]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(count[w] > 0 for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    nothing = unigrams.word_scores(no_docs.withColumn("train", F.lit(True)), "train")
    assert nothing.count() == 0


def test_no_training_text(spark, no_docs):
    model = suffixtree.learn(no_docs)
    docs = spark.createDataFrame([("ab",), (None,)], "text string")
    scores = [r[0] for r in docs.select(suffixtree.log_probability(spark, F.col("text"), model)).collect()]
    assert np.allclose(scores, [-3 * math.log10(256), -math.log10(256)])
