from collections import defaultdict
from itertools import permutations

from corelens.llm import filteraudit

LABELS = "doc_id long, quality int, toxic int"
BREAKS = "\t\n\v\f\r"


def failures(docs):
    """The failed filters of each row, by plain Python."""
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = [w for w in text.translate({ord(c): " " for c in BREAKS}).split(" ") if w]
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * any(c in text for c in "#$%&*|")
        failed += "E" * any(o is not None and doc_id is not None and o < doc_id and (t or "") == text for o, t, *_ in docs)
        out.append(failed)
    return out


def walk(docs, labels):
    """Apply the filters one after the other in every order."""
    good, toxic = ({k for k, *v in labels if k is not None and v[i] == 1} for i in (0, 1))
    parts = defaultdict(list)
    for row, failed in zip(docs, failures(docs)):
        parts[row[2] or ""].append((row[0], failed))
    out = {}
    for part, rows in parts.items():
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [(k, x) for k, x in left if f in x]
                left = [(k, x) for k, x in left if f not in x]
                shares[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in x for _, x in rows) - len(gone), sum(x == f for _, x in rows),
                    sum(k in good for k, _ in gone), sum(k in toxic for k, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def check(spark, docs, labels):
    found = filteraudit.audit_documents(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, part string"), spark.createDataFrame(labels, LABELS))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                             "toxic_lost", "shapley"]
    rows = found.collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == walk(docs, labels) and len(rows) == len(walk(docs, labels))


def test_counts_equal_a_walk_through_all_orders(spark):
    varied = " ".join(f"w{i}" for i in range(250))
    texts = [varied, varied + " #", "word " * 300, "WORD " * 300, "LOUD & short", varied + "\n" + "X" * 60, None, ""]
    docs = [(i, texts[i * i % 11 % 8], ["en", "de", None, ""][i % 4], "x") for i in range(90)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)]
    check(spark, docs, labels)


def test_odd_rows(spark, odd_rows):
    labels = [(5, 1, None), (5, 0, 1), (9, 1, 0), (None, 1, 1), (77, 1, 1)]
    check(spark, [(*r[:3], "x") for r in odd_rows] + [(None, "", "en", "x"), (None, None, "en", "x")], labels)
    check(spark, [], labels)
    check(spark, [(1, "a", "en", "x")], [])


def test_weights_are_those_of_all_orders():
    for n in (1, 2, 3, 5):
        weights = filteraudit.shapley_weights(n)
        for i in range(n):
            expected = [0] * (1 << n)
            for order in permutations(range(n)):
                before = sum(1 << j for j in order[:order.index(i)])
                expected[before | 1 << i] += 1
                expected[before] -= 1
            assert weights[i][1:] == expected[1:]
