"""Stages of the corpus pipeline: functions of (spark, docs, data_dir) that return what they keep.

All but the last return the columns of ``docs`` unchanged. Every row is judged by
itself, also if its id is missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.decontamination import benchmark_matches
from wardbook.llm.exact_dedup import exact_duplicates
from wardbook.llm.jaccard_join import near_duplicates
from wardbook.llm.sentencepiece_codec import encoded
from wardbook.llm.tables import staged
from wardbook.llm.toxicity import toxicity, toxicity_model

#: Documents with at least this score are toxic.
TOXIC_SCORE = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labelled rows that a toxicity model may learn from; the others are held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique number in ``_row``, in the order of their ids, missing ones last.

    That is the id itself if every row has one of its own. Otherwise rows are
    numbered and written, since numbers may change when they are computed again.
    """
    keyed = docs.withColumn("_row", F.col("doc_id").try_cast("long"))
    if keyed.groupBy("_row").count().where("_row is null or count > 1").isEmpty():
        return keyed
    number = F.monotonically_increasing_id()
    ordered = docs.withColumn("_row", number).orderBy(F.asc_nulls_last("doc_id"), "_row")
    return staged(ordered.withColumn("_row", number), "numbered")


def _without(keyed: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """The documents whose rows aren't in ``rejected``."""
    return keyed.join(staged(rejected.select("_row").distinct(), label), "_row", "left_anti").drop("_row")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity_model(docs, learning_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    keyed = _keyed(docs)
    return _without(keyed, toxicity(keyed, model, "_row").where(F.col("score") >= TOXIC_SCORE), "toxic")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every text, the one with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, exact_duplicates(keyed, "_row").where("not kept"), "copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates(keyed, "_row").where("component_id <> _row"), "near-copies")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _keyed(docs)
    return _without(keyed, benchmark_matches(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "_row"), "leaks")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return staged(encoded(docs, tokenizer_file("piece_bpe_32k.model")), "token-ids")
