"""Clean a document table for training: filter, deduplicate, decontaminate, encode.

``run(spark, data_dir)`` applies ``STAGES`` in order to the ``documents`` table.
Each stage gets what the one before it kept; its result is written as Parquet to
the session's shared folder and read back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm import stages
from wardbook.llm.tables import staged

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact duplicates", stages.without_copies),
    ("near duplicates", stages.without_near_copies),
    ("benchmark decontamination", stages.without_benchmark),
    ("SentencePiece encoding", stages.token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document that all filters keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
