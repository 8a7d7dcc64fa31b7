import re

import numpy as np

from corelens.llm import licenses
from tests.llm.conftest import invented

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def phrases_slowly(text):
    """Places and labels of the phrases, word by word."""
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, found = re.findall(WORD, low), []
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_a_slow_search(spark, odd_rows, no_docs):
    r, texts = np.random.default_rng(8), [t for _, t, *_ in odd_rows]
    parts = ["MIT", "license", "License.", "apache", "general", "public", "the", "é", "GNU"]
    texts += [" ".join(r.choice(parts, 60)) for _ in range(80)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row["n_words"], row["phrases"], row["first_word"], row["last_word"], row["phrase_labels"]) == phrases_slowly(texts[row["doc_id"]])
        assert 0 <= row["score"] <= 1 and set(row["phrase_labels"].split(",")) <= {*row["labels"].split(","), ""}
    assert licenses.find_licenses(no_docs).count() == 0


def test_changed_notices_are_still_found(spark):
    notice = next(n for n in licenses.NOTICES if n.startswith("Permission"))
    words = notice.split()
    texts = {1: notice, 2: " ".join(words[:9] + ["hereby"] + words[9:]), 3: " ".join(words[:12] + words[13:]), 4: " ".join(words[:12]),
             5: "Licensed under CC BY-NC 4.0."}
    docs = [(k, f"{invented(k, 90)} {t} {invented(k + 9, 40)}") for k, t in texts.items()]
    labels = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert labels == {1: "MIT", 2: "MIT", 3: "MIT", 4: "", 5: "CC-BY-NC-4.0"}
