"""Training-corpus pipeline: from raw documents to packed training sequences.

Toxic documents go first, then those of poor quality, then all but one of each group of
near duplicates; what is left is packed into sequences of 2048 tokens.  Every stage
takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corelens.llm import stages
from corelens.session import scratch_path

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality", stages.drop_poor),
    ("near_duplicates", stages.drop_near_duplicates),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
