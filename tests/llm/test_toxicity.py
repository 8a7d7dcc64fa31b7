import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corelens.llm import toxicity
from tests.llm.conftest import invented

#: Invented stand-ins for insults.
INSULTS = ["grelf", "snorb", "quaxil"]


def labelled(start, n):
    """Made-up prose; every fourth text holds two stand-in insults somewhere."""
    r, texts, labels = np.random.default_rng(start), [], []
    for k in range(n):
        words = invented(start + k, int(r.integers(20, 200))).split()
        labels.append(int(k % 4 == 0))
        for at in r.integers(0, len(words), 2 * labels[-1]):
            words[at] = str(r.choice(INSULTS))
        texts.append(" ".join(words))
    return pa.array(texts), np.array(labels)


def test_unseen_texts_are_told_apart():
    model = toxicity.train(*labelled(0, 300))
    texts, labels = labelled(5000, 200)
    flagged = toxicity.score_texts(model, texts) >= toxicity.TOXIC
    assert flagged[labels == 1].mean() > 0.95 and flagged[labels == 0].mean() < 0.05


def clauses(start, n):
    """Made-up clauses without spaces; every fourth text holds a stand-in insult behind the tenth character of one."""
    r, texts, labels = np.random.default_rng(start), [], []
    for k in range(n):
        made = ["".join(map(chr, r.integers(0x4E00, 0x4E80, int(r.integers(20, 40))))) for _ in range(r.integers(1, 6))]
        labels.append(int(k % 4 == 0))
        if labels[-1]:
            at, cut = int(r.integers(len(made))), int(r.integers(10, 18))
            made[at] = made[at][:cut] + "\u5F00\u5F11\u5F22" + made[at][cut:]
        texts.append("\u3002".join(made))
    return pa.array(texts), np.array(labels)


def test_insults_deep_in_a_clause_without_spaces_are_found():
    model = toxicity.train(*clauses(0, 400))
    texts, labels = clauses(5000, 200)
    flagged = toxicity.score_texts(model, texts) >= toxicity.TOXIC
    assert flagged[labels == 1].mean() > 0.95 and flagged[labels == 0].mean() < 0.05


def test_steps_cover_every_word_and_keep_characters_whole():
    column = pa.array(["ab\u3001" + "x\u4E2D\u00E9" * 40 + "\u00BB" + "y" * 25, None, "z" * 24 + "\u2014q"])
    texts = toxicity.read_texts(column)
    runs = toxicity._cut_long(texts.data, toxicity._read_words(texts))
    raw, covered = texts.data.tobytes(), np.zeros(len(texts.data), bool)
    for a, b in zip(runs.start, runs.end):
        raw[a:b].decode()
        covered[a:b] = True
    assert bytes(texts.data[~covered]).decode() == "\u3001\u00BB\u2014"
    assert (runs.end - runs.start).max() <= toxicity.STEP + 3 and runs.text.tolist().count(2) == 2


def test_gradient_equals_finite_differences():
    texts, labels = labelled(9, 8)
    words = toxicity.read_windows(toxicity.read_texts(texts))
    model, windows = toxicity.ToxicityModel.fresh(np.sort(words.hashes[::2])), words.windows
    target = labels[words.window_text].astype(np.float32)
    loss = lambda: np.mean(np.logaddexp(0, odds := model.forward(model.inputs(words), windows).astype(float)) - target * odds)
    for name in model.WEIGHTS:
        setattr(model, name, getattr(model, name).astype(np.float64))
    gradient = model.gradient(model.inputs(words), words, windows, target)
    r = np.random.default_rng(1)
    for name in model.WEIGHTS:
        weight, slope = getattr(model, name), gradient[name]
        at = tuple(x[0] for x in np.nonzero(slope)) if r.random() < 0.5 else np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 1e-4
        up = loss()
        weight[at] -= 2e-4
        down = loss()
        weight[at] += 1e-4
        assert np.isclose((up - down) / 2e-4, slope[at], rtol=0.02, atol=1e-6), name


def test_odd_rows(spark, odd_docs, no_docs):
    model = toxicity.train(*labelled(0, 60), updates=20)
    rows = odd_docs.select("doc_id", toxicity.toxicity(spark, F.col("text"), model).alias("s")).collect()
    assert len(rows) == 10 and all(0 <= r["s"] <= 1 for r in rows)
    assert {r["s"] for r in rows if r["doc_id"] in (1, 2, 3)} == {0}
    assert no_docs.select(toxicity.toxicity(spark, F.col("text"), model)).count() == 0
    one_label = toxicity.train(pa.array(["a b", "c"]), np.array([0, 0]))
    assert toxicity.score_texts(one_label, pa.array(["a", None])).tolist() == [0, 0]
