import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corelens.llm import stages
from tests.llm.conftest import invented

CLASHING = ["toxicity_score", "is_toxic", "measures", "host_key", "path_key", "accepted", "evidence", "label", "score",
            "doc", "key", "place", "content", "class_id", "kept_id", "component"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose with junk, a stand-in insult and copies; the labels cover half of it."""
    rows = []
    for k in range(400):
        junk, toxic = k % 5 == 1, k % 5 == 2
        words = invented(k if k % 10 else 0, 80).split()
        if junk:
            words = [w + "###" for w in words]
        if toxic:
            words[k % 80] = words[k * 7 % 80] = "grelf"
        rows.append((k, " ".join(words), "en", f"s{k % 3}", 0, int(not junk), int(toxic)))
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int, toxic int")
    path = str(tmp_path_factory.mktemp("corpus"))
    rows.drop("quality", "toxic").write.parquet(f"{path}/documents.parquet")
    rows.where("doc_id % 4 < 2").select("doc_id", "quality", "toxic").write.parquet(f"{path}/labels.parquet")
    return path


def ids(table):
    return sorted(r["doc_id"] for r in table.select("doc_id").collect())


def nearly(found, expected):
    """Classifiers that learn from so few documents may err on one in fifty."""
    return len(found) == len(set(found)) and len(set(found) ^ set(expected)) <= len(expected) / 50


def test_each_stage_takes_out_its_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert nearly(ids(stages.drop_toxic(spark, docs, folder)), [k for k in range(400) if k % 5 != 2])
    assert nearly(ids(stages.drop_poor(spark, docs, folder)), [k for k in range(400) if k % 5 != 1])
    assert ids(stages.drop_near_duplicates(spark, docs, folder)) == [k for k in range(400) if k % 10 or not k]


def test_the_pipeline_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    found = sorted({r["doc_id"] for r in packed.collect()})
    assert nearly(found, [k for k in range(400) if k % 5 not in (1, 2) and (k % 10 or not k)])


@pytest.mark.parametrize("stage", [stages.drop_toxic, stages.drop_poor, stages.drop_near_duplicates])
def test_odd_rows(spark, folder, odd_docs, no_docs, stage):
    nameless = spark.createDataFrame([(None, "plain words", "en", "a", 0)] * 2, odd_docs.schema)
    docs = odd_docs.union(nameless).withColumns({c: F.lit("old") for c in CLASHING})
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.where(" and ".join(f"{c} = 'old'" for c in CLASHING)).collect()]
    assert [k for k, _ in found].count(None) == 2
    numbers = sorted(k for k, _ in found if k is not None)
    expected = {stages.drop_near_duplicates: [1, 3, 4, 5, 7, 8, 9]}.get(stage)
    assert numbers == expected if expected else set(numbers) >= {4, 5, 6, 8, 9} and numbers.count(9) == 2
    assert stage(spark, no_docs, folder).count() == 0
