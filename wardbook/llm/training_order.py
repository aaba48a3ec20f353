"""Token sequences in a shuffled training order, as shards of fixed stride.

Texts are encoded and packed into sequences of equal length. A keyed Feistel
network then permutes the sequence numbers: each sequence can compute its slot in
the training order by itself, without a random sort. Consecutive slots form a
shard; every sequence has the same size, so a reader finds any slot by
multiplication and can resume anywhere.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import staged

#: Splits a text into the parts that are encoded apart.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROUNDS = 6
#: Token ids shrink by a third more than with the default codec.
_DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}


def feistel(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``range(size)`` chosen by ``key``, at the given numbers.

    The network permutes the next power of four; a result outside the range is
    permuted again until it falls inside (cycle walking), fewer than four times on
    average.
    """
    half = np.uint64(max(1, (max(size, 2) - 1).bit_length() + 1 >> 1))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.Generator(np.random.Philox(key)).integers(0, 2**63, _ROUNDS, np.uint64)
    found, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = found[walking] >> half, found[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        found[walking] = left << half | right
        walking = walking[found[walking] >= size]
    return found.astype(np.int64)


def _pack(ranks: bytes, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        end = len(table)  # the id after a text
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

        def rows(tokens: np.ndarray, n: list[int]) -> pa.RecordBatch:
            packed = [row.tobytes() for row in tokens.astype("<u4" if end > 65535 else "<u2").reshape(-1, length)]
            return pa.RecordBatch.from_arrays([pa.array(n, pa.int32()), pa.array(packed, pa.binary())], ["n_tokens", "tokens"])

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(np.array(encoding.encode_ordinary(text.as_py()) + [end], np.int64))
                size += len(held[-1])
                if size >= 256 * length:
                    stream = np.concatenate(held)
                    whole = size // length * length
                    yield rows(stream[:whole], [length] * (whole // length))
                    held, size = [stream[whole:]], size - whole
        if size:
            stream = np.concatenate(held)
            n = [min(length, size - start) for start in range(0, size, length)]
            yield rows(np.pad(stream, (0, -size % length), constant_values=end), n)

    return pack


def training_order(
    docs: DataFrame, ranks: bytes, key: int, text_col: str = "text", length: int = 1024, shard_sequences: int = 8192
) -> DataFrame:
    """Every text's tokens, in sequences that have a place in the training order.

    ``ranks`` is a file of base-64 tokens and their ranks. Each text is followed by
    the id after the last rank. Texts that one task reads are packed one after the
    other; only a task's last sequence is padded, with that same id.

    Returns one row per sequence: ``shard``, ``slot`` (0 to the number of sequences
    less one, each once), ``n_tokens`` without padding and ``tokens``, ``length``
    little-endian integers of two bytes (four if there are over 65,535 ids). Each
    partition holds one shard in the order of its slots.

    Null texts have no tokens; an empty one has its end mark. Repeated rows are
    encoded each time. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    packed = docs.select(text_col).dropna().mapInArrow(_pack(shared, length), "n_tokens int, tokens binary")
    numbered = F.monotonically_increasing_id()
    packed = packed.withColumn("task", F.shiftright(numbered, 33)).withColumn("at", numbered.bitwiseAND(F.lit(2**33 - 1)))
    packed = staged(packed, "sequences", _DENSE)

    tasks = packed.groupBy("task").agg(F.count("*").alias("n"))  # one row per task
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(tasks.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "sequence-offsets")
    size = tasks.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(feistel(number.to_numpy(), size, key))

    placed = packed.join(tasks, "task").withColumn("slot", slot(F.col("first") + F.col("at")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
    placed = placed.repartitionById(max(1, -(-size // shard_sequences)), F.col("shard")).sortWithinPartitions("slot")
    return placed.select("shard", "slot", "n_tokens", "tokens")


def write_shards(ordered: DataFrame, uri: str) -> DataFrame:
    """Write each shard's tokens as one file of fixed stride; returns ``shard``, ``first_slot``, ``n_sequences``, ``n_tokens`` and ``file``.

    ``uri`` names a folder that every executor can reach. A task writes under a
    name of its own and renames the whole file, so a repeated task does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(uri)
        store.create_dir(folder)
        shard, out, first, n, tokens = None, None, 0, 0, 0
        draft = f"{folder}/.draft-{uuid4().hex}"
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    shard, first, out = row["shard"], row["slot"], store.open_output_stream(draft)
                out.write(row["tokens"])
                n, tokens = n + 1, tokens + row["n_tokens"]
        if out is not None:
            out.close()
            name = f"shard-{shard:06d}.bin"
            store.move(draft, f"{folder}/{name}")
            yield pa.RecordBatch.from_pylist([{"shard": shard, "first_slot": first, "n_sequences": n, "n_tokens": tokens, "file": name}])

    return ordered.mapInArrow(write, "shard long, first_slot long, n_sequences long, n_tokens long, file string")


def read_from(folder: str, slot: int, length: int, shard_sequences: int, dtype: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, read one after the other from a local or mounted folder."""
    shard, skip = divmod(slot, shard_sequences)
    while os.path.exists(path := os.path.join(folder, f"shard-{shard:06d}.bin")):
        yield from np.memmap(path, dtype, "r").reshape(-1, length)[skip:]
        shard, skip = shard + 1, 0
