import re
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corelens.llm import fertility
from tests.llm.conftest import invented

SPACE = r"[^\x20\x09-\x0D]+"


def count_slowly(text):
    """The plain counts of one text, word by word."""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_slow_count(spark, odd_docs, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    line = invented(1, 12)
    texts = [r[1] or "" for r in odd_rows] + [f"{line}\n{line}\n x\n\n \nx\n x", "a b c d e f a b c d e a b c d", "a##é <b>|&"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = SentencePieceProcessor(model_file=path)
    for r in docs.select("doc_id", fertility.measures(F.col("text"), path).alias("m")).select("doc_id", "m.*").collect():
        text = texts[r["doc_id"]]
        assert tuple(r[c] for c in fertility.COUNTS[:5]) == count_slowly(text)
        ids = [i for w in re.findall(SPACE, text) for i in pieces.encode(w)]
        assert (r["n_tokens"], r["n_byte_tokens"]) == (len(ids), sum(map(pieces.is_byte, ids)))


def test_text_foreign_to_the_vocabulary_is_rejected(spark, odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    good = [(k, invented(k, 200), "en") for k in range(60)]
    odd = [(100, " ".join(chr(0x13000 + (7 * k) % 900) * 3 for k in range(200)), "en"), (101, good[0][1][:1200] + " a b" * 200, "en")]
    kept = {r["doc_id"]: r["kept"] for r in fertility.judge(
        spark.createDataFrame(good + odd, "doc_id long, text string, lang string"), path).collect()}
    assert not kept[100] and not kept[101] and all(kept[k] for k in range(60))
    rows = {r["doc_id"]: r["kept"] for r in fertility.judge(odd_docs, path).collect()}
    assert rows == {**dict.fromkeys([1, 2, 3, 4, 7, 8], False), 5: True, 6: True, 9: True}
    assert fertility.judge(no_docs, path).count() == 0
