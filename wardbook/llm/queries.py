"""The corpus operators applied to a data folder: one function of (spark, data_dir) per query."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.decontamination import benchmark_matches
from wardbook.llm.exact_dedup import exact_duplicates
from wardbook.llm.jaccard_join import near_duplicates
from wardbook.llm.language_id import language_model, languages
from wardbook.llm.lexical_search import ranked_search
from wardbook.llm.merkle import folded_root, manifest, record_digest
from wardbook.llm.mixing import mixed
from wardbook.llm.pii import personal_data, personal_data_digest
from wardbook.llm.secrets import secret_digest, secrets
from wardbook.llm.sentencepiece_codec import encoded
from wardbook.llm.stages import TOXIC_SCORE, learning_labels, tokenizer_file
from wardbook.llm.substring_dedup import repeated_passages
from wardbook.llm.tables import staged
from wardbook.llm.training_order import training_order, write_shards
from wardbook.llm.toxicity import toxicity, toxicity_model
from wardbook.session import shared_root

#: Shards are written in so many rounds, as each needs disk space for shuffling its own sequences only.
_SHARD_ROUNDS = 4


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest document it is connected to by five-word similarity of 0.8 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what is left without passages of 50 words or more that an earlier document holds."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity(docs, toxicity_model(docs, learning_labels(_table(spark, data_dir, "labels"))))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, decoded again and compared with the original library."""
    return encoded(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many secrets it holds and where."""
    return secret_digest(secrets(_table(spark, data_dir, "documents")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much personal data it holds and where."""
    return personal_data_digest(personal_data(_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages(docs, language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shuffled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in a shuffled training order, written to a new folder: one row per shard file."""
    ordered = training_order(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), key=20)
    folder = f"{shared_root(spark)}/corpus/shards-{uuid4().hex}"
    rounds = [ordered.where(F.col("shard") % _SHARD_ROUNDS == i) for i in range(_SHARD_ROUNDS)]
    written = reduce(DataFrame.union, [staged(write_shards(part, folder), "shard-files") for part in rounds])
    return written.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree over all documents, and whether a copy that may lack line breaks still fits."""
    docs = _table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest(docs, columns, carried={"received": record_digest(*[F.col(c) for c in columns[:-1]], text)})
    siblings = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    proven = proven.withColumn("folded_root", folded_root(F.col("received"), F.col("proof")))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    found = mixed(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
