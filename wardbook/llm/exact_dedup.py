"""Exact duplicates by deterministic naming of text blocks.

Each text is cut into blocks of fixed size. The distinct blocks are sorted, and a
block's place in that order is its integer name. Adjacent names are then paired and
the distinct pairs sorted and numbered in the same way, level by level, until one
name stands for the whole text. Equal texts end with equal names and different
texts with different ones.

Only distinct contents are sorted, combined before the shuffle, so a group of copies
of any size costs one row per task. A block's name is looked up by its SHA-256
digest, so texts themselves are never joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import staged

#: Runs of white space other than one plain space, so that most words cost no replacement.
_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE_RUN, " ")


def _numbered(contents: DataFrame, label: str) -> DataFrame:
    """The distinct rows of ``contents`` with integers in ``_name`` that ascend in their sorted order."""
    distinct = staged(contents.distinct(), f"distinct-{label}")
    ordered = distinct.repartitionByRange(*distinct.columns).sortWithinPartitions(*distinct.columns)
    return ordered.withColumn("_name", F.monotonically_increasing_id())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16384) -> DataFrame:
    """Which rows hold the same text, white space runs counted as one space.

    Returns one row per input row: the id, ``keep_id`` (smallest id with that
    text), ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` of
    the normalised text in UTF-8.

    A null text counts as empty, and empty texts equal each other. Rows without
    an id are kept only if no row with an id has their text. Rows that repeat an
    id and a text count as rows and share the verdict. Other columns are ignored.
    """
    text = docs.select(F.col(id_col).alias("_id"), normalised_text(F.col(text_col)).alias("_text"))
    text = text.withColumn("_bytes", F.col("_text").cast("binary"))
    last = F.floor((F.greatest(F.octet_length("_bytes"), F.lit(1)) - 1) / block_bytes).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(F.col("_bytes"), i * block_bytes + 1, F.lit(block_bytes))
    )
    names = _numbered(text.select(F.explode(blocks).alias("_block")), "blocks")
    names = staged(names.select(F.sha2("_block", 256).alias("_digest"), "_name"), "block-names")

    row = ["_row", "_id", "text_sha256"]
    texts = text.select(
        F.monotonically_increasing_id().alias("_row"),
        "_id",
        F.sha2("_bytes", 256).alias("text_sha256"),
        F.transform(blocks, lambda block: F.sha2(block, 256)).alias("_digests"),
    )
    cut = texts.select(*row, F.size("_digests").alias("_parts"), F.posexplode("_digests").alias("_at", "_digest"))
    level = staged(cut.join(names, "_digest").select(*row, "_parts", "_at", "_name"), "named-blocks")
    root = ["_level", "_name"]
    ended = [_ended(level, 0)]
    while not (open_ := level.where("_parts > 1")).isEmpty():
        level = _next_level(open_, row, f"pairs-{len(ended)}")
        ended.append(_ended(level, len(ended)))
    level = reduce(DataFrame.union, ended)
    groups = level.groupBy(*root).agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(groups.where("group_size > 1"), "copy-groups")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("_id")).otherwise(F.col("keep_id"))
    return level.join(groups, root, "left").select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def _ended(level: DataFrame, number: int) -> DataFrame:
    """The texts that one name stands for at this level."""
    return level.where("_parts = 1").select("_id", "text_sha256", F.lit(number).alias("_level"), "_name")


def _next_level(level: DataFrame, row: list[str], label: str) -> DataFrame:
    """Pair each text's adjacent names and name the pairs; a last name without a neighbour is paired with -1."""
    second = F.col("_at").bitwiseAND(F.lit(1)) == 1
    pairs = level.groupBy(*row, "_parts", F.shiftright("_at", 1).alias("_at")).agg(
        F.max(F.when(~second, F.col("_name"))).alias("_left"),
        F.coalesce(F.max(F.when(second, F.col("_name"))), F.lit(-1).cast("long")).alias("_right"),
    )
    pairs = staged(pairs, label)
    names = staged(_numbered(pairs.select("_left", "_right"), label), f"names-{label}")
    parts = F.shiftright(F.col("_parts") + 1, 1).alias("_parts")
    return staged(pairs.join(names, ["_left", "_right"]).select(*row, parts, "_at", "_name"), f"named-{label}")
