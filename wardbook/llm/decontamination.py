"""Benchmark passages in a corpus, found by pigeonhole edit matching.

An item that occurs in a text with at most k edits and is cut into k + 1 pieces
has at least one piece there unchanged. One automaton finds all pieces of all
items in a single pass over each text; around every hit, bit-parallel edit
distance then decides whether the whole item is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import tidy

#: Items are matched in blocks of about this many characters, which bounds what is broadcast.
_BLOCK_CHARS = 1 << 20


class Item(NamedTuple):
    item_id: int
    text: str
    budget: int
    #: Whether it counts only where no letter or digit adjoins.
    alone: bool = False


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space and none at the ends."""
    return " ".join((text or "").lower().split())


def pieces(item: Item) -> list[tuple[int, str]]:
    """The item in ``budget + 1`` pieces of about equal length, with their offsets."""
    cuts = [len(item.text) * i // (item.budget + 1) for i in range(item.budget + 2)]
    return [(a, item.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any part of ``text``, and where that part ends.

    Myers' algorithm: the column of the edit matrix is kept as two integers of
    one bit per pattern character, whatever the length of the pattern.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(level | up) & full, up & level
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1, left << 1
        up, down = (left | ~(level | right)) & full, right & level
        best = min(best, (distance, at))
    return best


def matches(text: str, automaton, items: list[Item]) -> dict[int, tuple[int, int]]:
    """For each item found within its budget: its edits and where it ends."""
    found: dict[int, tuple[int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for end, (piece_end, holders) in automaton.iter(text):
        for number, offset in holders:
            item, start = items[number], end + 1 - piece_end - offset
            if found.get(number, (1,))[0] == 0 or (number, start) in tried:
                continue
            tried.add((number, start))
            if item.alone and (text[max(0, start - 1) : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                continue
            low = max(0, start - item.budget)
            edits, at = best_match(item.text, text[low : start + len(item.text) + item.budget])
            if edits <= item.budget:
                found[number] = min(found.get(number, (edits, low + at)), (edits, low + at))
    return found


def _automaton(items: list[Item]):
    holders: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for offset, piece in pieces(item):
            holders.setdefault(piece, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, held in holders.items():
        automaton.add_word(piece, (len(piece), held))
    automaton.make_automaton()
    return automaton


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        automaton = _automaton(items)
        for batch in batches:
            rows = []
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, (edits, end) in matches(plain(text.as_py()), automaton, items).items():
                    rows.append((id_, items[number].item_id, edits, end))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item_id", "edits", "end"])

    return search


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    error_rate: float = 0.05,
    min_piece: int = 12,
    short: int = 24,
) -> DataFrame:
    """Every benchmark item that a text contains, up to a share of edited characters.

    Returns one row per text and item: the id, ``item_id``, ``edits`` (inserted,
    deleted and replaced characters) and ``end``, the position in the normalised
    text after the best match. Case and runs of white space don't count.

    An item's budget is ``error_rate`` of its length, less where pieces would be
    shorter than ``min_piece`` characters. Items under ``short`` characters are found
    only without edits and as whole words, since they would be part of other words by
    chance. Null and blank items are in no text. A null text contains nothing. Rows
    without an id are reported with a null id; repeated rows are reported each. Other
    columns of both tables are ignored.

    Items go to the tasks in blocks of bounded size, each with a pass of its own
    over the texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = benchmark.select(F.col("item_id").cast("long"), F.col("text"))
    blocks = int(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARS + 1
    found = spark.createDataFrame([], "id long, item_id long, edits long, end long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(row.item_id, plain(row.text)) for row in part]
        items = [
            Item(i, t, 0 if len(t) < short else max(0, min(int(error_rate * len(t)), len(t) // min_piece - 1)), len(t) < short)
            for i, t in items
            if t
        ]
        if items:
            shared = spark.sparkContext.broadcast(items)
            found = found.union(docs.mapInArrow(tidy(_search(shared)), "id long, item_id long, edits long, end long"))
    return found.withColumnRenamed("id", id_col)
