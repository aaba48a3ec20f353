"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. Every document of a source is taken as
often as the target needs in full, and once more with the probability that is left.
Rather than drawing each document by itself, the flight of the cube method moves the
probabilities of three documents at a time along a direction that changes neither the
expected words nor the expected documents, until one of them is 0 or 1. A block of
documents ends with two undecided ones at most; these are gathered in new blocks until
one block for each source is left. Its last few documents are decided together, by the
combination that comes closest to the totals.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import staged
from wardbook.operators.ranking import sequential_ids

#: Undecided documents that are moved together; a block leaves two at most.
BLOCK = 512
#: Undecided documents of a source that are decided by trying all their combinations.
LANDING = 12
#: A source gives at most this many times its words.
MOST_REPEATS = 3
_SURE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The words that each source should give: ``sizes`` with its ``number`` from 0 and its ``target``.

    ``sizes`` has one row for each ``source`` with its ``source_size``. The sources in
    ascending order of their names, a missing name last, weigh ``weights``, over and
    over, and share the sum of all sizes. No target exceeds ``MOST_REPEATS`` times its
    source's size; what is above is shared among the other sources by their weights.
    """
    named = sizes.withColumn("last", F.col("source").isNull())
    ranked = sequential_ids(named, ["last", "source"], "number", start=0, cache_input=False).drop("last")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    ranked = staged(ranked.withColumn("weight", weight), "source-sizes")
    limit = F.col("source_size") * MOST_REPEATS
    words, units = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    # All sources below their limit have the same words for each unit of weight, which grows as others reach theirs.
    share, full = words / max(units, 1), 0
    while True:
        n, held, weighed = ranked.where(limit <= F.col("weight") * share).agg(F.count("*"), F.sum(limit), F.sum("weight")).first()
        if n <= full or weighed == units:
            return ranked.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share)).drop("weight")
        share, full = (words - held) / (units - weighed), n


def _flight(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator, rest: int) -> np.ndarray:
    """Move the chances to 0 or 1, three documents at a time, until ``rest`` undecided ones are left.

    Neither the expected words nor the expected number of documents changes.
    """
    waiting = [i for i in draw.permutation(len(chance)).tolist() if _SURE < chance[i] < 1 - _SURE]
    chance, size = chance.tolist(), size.tolist()
    held: list[int] = []
    for side in draw.random(len(chance)).tolist():
        while len(held) < 3 and waiting:
            held.append(waiting.pop())
        if len(held) < 3 or len(held) + len(waiting) <= rest:
            break
        a, b, c = held
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - chance[i]) / m if m > 0 else chance[i] / -m for i, m in zip(held, move, strict=True) if m)
        down = min(chance[i] / m if m > 0 else (1 - chance[i]) / -m for i, m in zip(held, move, strict=True) if m)
        # Going each way as often as the other one is long keeps every chance as it was on average.
        step = up if side * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            chance[i] += step * m
        held = [i for i in held if _SURE < chance[i] < 1 - _SURE]
    return np.array(chance)


def _landing(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last documents together: nearest to the expected words, then to the expected number of documents."""
    open_ = np.flatnonzero((chance > _SURE) & (chance < 1 - _SURE))
    if len(open_):
        ways = np.array(list(product((0, 1), repeat=len(open_))))
        words = np.abs(ways @ size[open_] - chance[open_] @ size[open_])
        number = np.abs(ways.sum(1) - chance[open_].sum())
        chance = chance.copy()
        chance[open_] = ways[np.lexsort((number, np.round(words, 6)))[0]]
    return chance


def _decided(seed: int):
    def decide(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size, chance = (block.column(c).to_numpy().astype(float) for c in ("size", "chance"))
        blocks = block.column("blocks")[0].as_py()
        draw = np.random.default_rng([seed, *(k.as_py() for k in key)])
        # Together, a source's blocks leave enough for the landing.
        chance = _flight(size, chance, draw, -(-LANDING // blocks))
        if blocks == 1:
            chance = _landing(size, chance)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(chance))

    return decide


def mixed(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into a mix whose sources come near their target weights.

    A document's size is its number of words ``[^\\x20\\x09-\\x0D]+``; see
    :func:`source_targets` for the targets. Returns one row per input row: the id,
    ``size``, ``source_size``, ``target`` (both of its source) and ``copies``, at most
    ``MOST_REPEATS``. Within a source all documents have the same chance to be taken
    once more than others, but for the last ``LANDING`` ones. Equal inputs and seeds give
    equal results.

    Null and empty texts have size 0. A null source is a source of its own. Every row
    is decided by itself, also if its id is missing or repeated. An empty table gives
    no rows. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = staged(source_targets(staged(sizes, "sources")).withColumnRenamed("source", "name"), "source-targets")
    state = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = sequential_ids(state, ["id", "size"], "place", ["number"], start=0, cache_input=False).select(
        "id", "size", "source_size", "target", "number", "place",
        F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("chance"),
        F.floor(F.col("place") / BLOCK).alias("block"),
        F.ceil(F.col("n") / BLOCK).alias("blocks"),
    )
    state = staged(state, "chances")
    is_open = F.col("chance").between(_SURE, 1 - _SURE)
    done, step = state.where(~is_open), 0
    while not (state := state.where(is_open)).isEmpty():
        moved = state.withColumn("step", F.lit(step)).groupBy("number", "step", "block").applyInArrow(_decided(seed), _schema(state, "step int"))
        moved = staged(moved.drop("step"), "chances")
        done, step = done.union(moved.where(~is_open)), step + 1
        # Two undecided documents at most are left of each block.
        state = moved.withColumn("block", F.floor(F.col("block") * 2 / BLOCK)).withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK))
    copies = (F.col("whole") + F.round("chance")).cast("int")
    return done.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in df.schema), *more])
