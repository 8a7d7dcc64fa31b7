import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corelens.llm import viterbi


def best_slowly(word, pieces, byte_score):
    """The score of the best split of a word, by trying every split."""
    if not word:
        return 0.0
    found = [byte_score + best_slowly(word[1:], pieces, byte_score)]
    return max(found + [s + best_slowly(word[len(p):], pieces, byte_score) for p, s in pieces.items() if word.startswith(p)])


def test_search_finds_the_best_split():
    r = np.random.default_rng(2)
    plain = sorted({"".join(r.choice(list("▁abc"), 1)) + "".join(r.choice(list("abc"), r.integers(0, 4))) for _ in range(40)})
    scores = np.concatenate([np.zeros(256), r.uniform(-9, -1, len(plain))])
    vocabulary = viterbi.Pieces([f"<{b}>" for b in range(256)] + plain, scores, np.arange(256))
    by_bytes = {p.replace("▁", " ").encode(): s for p, s in zip(plain, scores[256:])}
    words = [(" " * int(r.integers(0, 2)) + "".join(r.choice(list("abcd"), r.integers(1, 9)))).encode() for _ in range(200)]
    ids, counts = vocabulary(words)
    for word, part in zip(words, np.split(ids, np.cumsum(counts)[:-1])):
        assert b"".join(vocabulary.data[vocabulary.start[i]:][:vocabulary.length[i]].tobytes() for i in part) == word
        total = sum(scores[i] if i >= 256 else vocabulary.byte_score for i in part)
        assert np.isclose(total, best_slowly(word, by_bytes, vocabulary.byte_score))


def test_odd_texts_come_back_exactly(spark, odd_docs, odd_rows, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = [r[1] for r in odd_rows] + [" ", "  a  ", "▁ ▁a", "\n\n", "a\x00b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("text", viterbi.encode(F.col("text"), path).alias("ids")).withColumn("back", viterbi.decode(F.col("ids"), path)).collect()
    assert all(r["back"] == (r["text"] or "") for r in rows) and len(rows) == len(texts)
    assert [r["ids"] for r in rows if not r["text"]] == [[], []]
    assert no_docs.select(viterbi.encode(F.col("text"), path)).count() == 0
    both = docs.select("text", viterbi.round_trip(F.col("text"), path).alias("coded")).collect()
    assert [(r["text"], r["coded"]["ids"]) for r in both] == [(r["text"], r["ids"]) for r in rows]
    assert all(r["coded"]["same_text"] for r in both)


def test_ids_are_those_of_the_library(tmp_path):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    r, model = np.random.default_rng(5), ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = ModelProto.SentencePiece
    made = {"▁" * int(r.integers(0, 2)) + "".join(r.choice(list("abc中"), r.integers(1, 5))) for _ in range(200)} | {"▁"}
    rows = ([("<unk>", 0, kinds.UNKNOWN), *((f"<0x{b:02X}>", 0, kinds.BYTE) for b in range(256))]
            + [(p, float(r.uniform(-9, -1)), kinds.NORMAL) for p in sorted(made)])
    for piece, score, kind in rows:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "made.model"
    path.write_bytes(model.SerializeToString())
    library, ours = SentencePieceProcessor(model_file=str(path)), viterbi.Lexicon(viterbi.Pieces.load(str(path)))
    words = ["".join(r.choice(list("abc中"), int(n))) for n in (*r.integers(1, 60, 300), 700, 900, 3000)]
    texts = [" ".join(words[i:i + 7]) for i in range(0, len(words), 7)]
    found = viterbi.encode_texts(pa.array(texts), ours).to_pylist()
    scores = np.array([s for _, s, _ in rows])
    for text, ids in zip(texts, found):
        expected = library.encode(text)
        assert len(ids) == len(expected) and np.isclose(scores[ids].sum(), scores[expected].sum()), text
