"""Removal of long passages that an earlier document holds too, by seed and extend.

Seeds are anchors: of every run of half-length word sequences the one with the
lowest fingerprint. Two texts that share a passage of the full length choose the
same anchor in it, so joining documents on anchors misses no such passage, while
only about one word in fourteen starts an anchor. An anchor that several
documents hold is then extended to the left and right, to every window of the
full length that chose it; windows also found in an earlier document are merged
into maximal repeats.

Whole copies are settled first and take no part in the search. All joins are on
fingerprints whose counts are combined before the shuffle, and a passage that
very many documents share meets one row that names its first holder, so no group
of holders is ever paired up or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import staged
from wardbook.llm.words import sequence_hashes, word_blocks, word_hashes

_LONGS = pa.list_(pa.int64())


def kept_words_sha256(text: bytes, keep: np.ndarray | None = None) -> str:
    """SHA-256 of the kept words (all without a mask), joined by single spaces."""
    digest, at, gap = sha256(), 0, b""
    for words in word_blocks(text):
        kept = words if keep is None else list(compress(words, keep[at : at + len(words)]))
        at += len(words)
        if kept:
            digest.update(gap + b" ".join(kept))
            gap = b" "
    return digest.hexdigest()


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` words, the fingerprint of the anchor that it chooses."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    halves = sequence_hashes(words, window // 2)
    return np.lib.stride_tricks.sliding_window_view(halves, window - window // 2 + 1).min(axis=1)


def _describe(window: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, digests, anchors = [], [], []
            for text in batch.column("text"):
                text = (text.as_py() or "").encode()
                words = word_hashes(text)
                n_words.append(len(words))
                digests.append(kept_words_sha256(text))
                anchors.append(np.unique(window_anchors(words, window)).view(np.int64))
            columns = [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(digests, pa.string()), pa.array(anchors, _LONGS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "sha256", "anchors"])

    return describe


def _extend(window: int):
    """The windows that chose one of the seeds, with their starts."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, windows = [], []
            for text, seeds in zip(batch.column("text"), batch.column("seeds"), strict=True):
                words = word_hashes((text.as_py() or "").encode())
                seeds = seeds.values.to_numpy().view(np.uint64)
                at = np.flatnonzero(np.isin(window_anchors(words, window), seeds))
                starts.append(at)
                windows.append(sequence_hashes(words, window)[at].view(np.int64))
            columns = [batch.column("id"), batch.column("text"), pa.array(starts, _LONGS), pa.array(windows, _LONGS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "starts", "windows"])

    return extend


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _remove(window: int):
    """Merge repeated windows into maximal ranges and hash what is left."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, spans = [], [], []
            for text, starts, windows, repeated in zip(*(batch.column(c) for c in ("text", "starts", "windows", "repeated")), strict=True):
                text = (text.as_py() or "").encode()
                n_words = sum(map(len, word_blocks(text)))
                at = starts.values.to_numpy()[np.isin(windows.values.to_numpy(), repeated.values.to_numpy())]
                steps = np.bincount(at, minlength=n_words + 1) - np.bincount(at + window, minlength=n_words + 1)
                keep = np.cumsum(steps[:n_words]) == 0
                edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]))).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
                before.append(kept_words_sha256(text))
                after.append(kept_words_sha256(text, keep))
            columns = [batch.column("id"), pa.array(before, pa.string()), pa.array(after, pa.string()), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "sha256", "kept_sha256", "removed"])

    return remove


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Words covered by a window of ``window`` words that a document with a smaller id holds too.

    Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``kept_sha256`` (the kept words joined by single spaces) and ``removed``, the
    maximal ranges of removed words as ``(start, end)`` with the end exclusive.
    Windows are judged on the input, not on what is left of earlier documents.

    Words are runs without ASCII white space, unchanged. A null text has none.
    Texts shorter than a window lose nothing. Rows without an id keep their words
    and take none from others. Rows that repeat an id count as one document.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    described = docs.mapInArrow(_describe(window), f"id {id_type}, n_words long, sha256 string, anchors array<long>")
    described = staged(described, "anchors")

    long = described.where((F.col("n_words") >= window) & F.col("id").isNotNull())
    same = long.groupBy("sha256").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = long.join(staged(same.where("n > 1"), "same-words"), "sha256").where("id > first")
    copies = staged(copies.select("id", "sha256").distinct(), "copies")

    held = long.join(copies, ["id", "sha256"], "left_anti").select("id", F.explode("anchors").alias("anchor"))
    shared = staged(held.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    seeds = held.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("seeds"))

    schema = f"id {id_type}, text string, starts array<long>, windows array<long>"
    extended = staged(docs.join(staged(seeds, "seeds"), "id").mapInArrow(_extend(window), schema), "extended")
    windows = extended.select("id", F.explode(F.array_distinct("windows")).alias("window"))
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = staged(first.where("n > 1").select("window", "first"), "first-holders")
    repeated = windows.join(first, "window").where("id > first").groupBy("id").agg(F.collect_set("window").alias("repeated"))

    schema = f"id {id_type}, sha256 string, kept_sha256 string, removed array<struct<start: long, end: long>>"
    changed = extended.join(staged(repeated, "repeated"), "id").mapInArrow(_remove(window), schema)
    ranges = schema.partition("removed ")[2]
    whole = copies.select("id", "sha256", F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit(None).cast(ranges).alias("removed"))
    changed = staged(changed.union(whole).dropDuplicates(["id", "sha256"]), "changed")

    all_ = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    removed = F.when(F.col("kept_sha256").isNull(), F.array().cast(ranges)).otherwise(F.coalesce("removed", all_))
    return (
        described.drop("anchors")
        .join(changed, ["id", "sha256"], "left")
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), removed.alias("removed"))
        .select(
            id_col,
            "n_words",
            F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
            "kept_sha256",
            "removed",
        )
    )
