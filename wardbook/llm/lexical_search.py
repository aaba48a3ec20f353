"""Ranked lexical search of a few queries over all documents, with hashed max-sketches.

Every document's impacts fold into a sketch: terms are hashed to coordinates, and each
coordinate keeps the largest impact of its terms. A query looks its own terms up in the
sketches of a whole batch of documents at once, which bounds every score from above.
Documents are then scored exactly in the order of their bounds, until a bound no longer
reaches the last of the best scores found so far. Each task goes on with the best scores
of its earlier batches, so most documents are never scored exactly.

Queries are taken in blocks of a bounded size, which are sent to all tasks; documents
never leave the task that reads them.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardbook.llm.tables import staged

#: Coordinates of a sketch.
WIDTH = 1024
#: Characters of query text, and queries, that one pass over the documents takes.
BLOCK_CHARACTERS, BLOCK_QUERIES = 4_000_000, 5_000
#: Documents whose sketches are looked up together.
_TOGETHER = 1024

#: Terms are runs of digits, letters and everything beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms ``[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+`` of a UTF-8 text, A-Z lower-cased."""
    return text.translate(_FOLD).split() if text else []


def _counted(numbers):
    """Per task: documents with terms and all their terms (both under a null term), and documents that hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holders = frozenset(numbers.value), Counter()
        n_docs = n_terms = 0
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                n_docs += bool(found)
                n_terms += len(found)
                holders.update(known.intersection(found))
        rows = [(None, n_docs, n_terms), *((term, n, 0) for term, n in holders.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["term", "n", "n_terms"])

    return count


class _Best:
    """The best documents of one query so far: higher scores first, then smaller ids, missing ones last."""

    def __init__(self, k: int):
        self.k, self.heap, self.least = k, [], 1

    def offer(self, score: int, id_) -> None:
        entry = (score, _Last(id_))
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, entry)
        else:
            heapq.heappushpop(self.heap, entry)
        if len(self.heap) == self.k:
            self.least = self.heap[0][0]


class _Last:
    """An id that counts as the smaller, the later it comes in a ranking."""

    __slots__ = ("id",)

    def __init__(self, id_):
        self.id = id_

    def __lt__(self, other: _Last) -> bool:
        if self.id is None or other.id is None:
            return self.id is None and other.id is not None
        return self.id > other.id

    def __eq__(self, other) -> bool:
        return self.id == other.id


def _search(queries, numbers, weights: np.ndarray, n_docs: int, n_terms: int, k: int, width: int, id_type: pa.DataType):
    """The best ``k`` documents of a task for each query, given as a pair of term numbers and their counts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(at, at % width, n * weights[at]) for at, n in queries.value]
        exact = [list(zip(at.tolist(), worth.tolist(), strict=True)) for at, _, worth in asked]
        best = [_Best(k) for _ in asked]
        known = numbers.value

        def look_up(ids: list, impacts: list[dict[int, int]]) -> None:
            sketch = np.zeros((width, len(ids)))
            for doc, held in enumerate(impacts):
                np.maximum.at(sketch[:, doc], np.fromiter(held, np.int64, len(held)) % width, np.fromiter(held.values(), np.int64, len(held)))
            for (_, coordinates, worth), parts, top in zip(asked, exact, best, strict=True):
                # A little more than the sum, as sums of very long queries aren't exact here.
                bound = (worth @ sketch[coordinates]) * (1 + 1e-9)
                likely = np.flatnonzero(bound >= top.least)
                for doc in likely[np.argsort(-bound[likely])].tolist():
                    if bound[doc] < top.least:
                        break
                    held = impacts[doc]
                    score = sum(w * held[t] for t, w in parts if t in held)
                    if score >= top.least:
                        top.offer(score, ids[doc])

        ids, impacts = [], []
        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = terms(text.as_py())
                length = 12 * (75 + 25 * len(found) * n_docs // n_terms) if found else 0
                counts = Counter(found)
                held = {known[t]: 10**9 * counts[t] // (1000 * counts[t] + length) for t in known.keys() & counts.keys()}
                if held:
                    ids.append(id_)
                    impacts.append(held)
                if len(ids) == _TOGETHER:
                    look_up(ids, impacts)
                    ids, impacts = [], []
        if ids:
            look_up(ids, impacts)
        for query, top in enumerate(best):
            if top.heap:
                scores, found = zip(*top.heap, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(scores), pa.int32()), pa.array(scores, pa.int64()), pa.array([f.id for f in found], id_type)], ["query", "score", "id"]
                )

    return search


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries in blocks that fit into every task."""
    held, size = [], 0
    for id_, text in queries.toLocalIterator():
        held.append((id_, terms(text.encode() if text else None)))
        size += len(text or "")
        if size >= BLOCK_CHARACTERS or len(held) >= BLOCK_QUERIES:
            yield held
            held, size = [], 0
    if held:
        yield held


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    width: int = WIDTH,
) -> DataFrame:
    """The ``k`` best documents for every query, in whole numbers that any machine gets alike.

    With N documents that have terms, L terms in all and df documents that hold a term,
    a term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms that
    holds it tf times adds ``weight * (10^9 tf div (1000 tf + 12 (75 + 25 n N div L)))``
    for each time the query has the term. Returns the query's id, ``rank`` from 1, the
    document's id and ``score``, for scores above 0; equal scores rank by ascending id,
    missing ids last.

    Null and empty texts have no terms, so they aren't found and find nothing. Repeated
    rows of documents are found each; repeated queries are answered each. Empty tables
    give no rows. Other columns are ignored. ``width`` is the number of a sketch's
    coordinates; it changes the work, not the result.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    ids, asked = id_type.simpleString(), queries.schema[query_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    answers = []
    for block in _blocks(queries.select(query_col, query_text_col)):
        numbers = {term: n for n, term in enumerate(dict.fromkeys(t for _, found in block for t in found))}
        shared = spark.sparkContext.broadcast(numbers)
        counted = docs.select("text").mapInArrow(_counted(shared), "term binary, n long, n_terms long")
        counted = counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_terms").alias("n_terms")).collect()
        holders = {row["term"] and bytes(row["term"]): row for row in counted}
        n_docs, n_terms = (holders[None]["n"], holders[None]["n_terms"]) if None in holders else (0, 0)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * (holders[t]["n"] if t in holders else 0) + 1))) for t in numbers]
        vectors = [Counter(numbers[t] for t in found) for _, found in block]
        vectors = [(np.fromiter(v, np.int64, len(v)), np.fromiter(v.values(), np.int64, len(v))) for v in vectors]
        search = _search(spark.sparkContext.broadcast(vectors), shared, np.array(weights, np.int64), n_docs, n_terms, k, width, to_arrow_type(id_type))
        found = docs.mapInArrow(search, f"query int, score long, id {ids}")

        order = [F.desc("score"), F.asc_nulls_last("id")]
        found = found.withColumn("part", F.spark_partition_id() % 64)
        for keys in (["query", "part"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, id_) for n, (id_, _) in enumerate(block)], f"query int, asked {asked}")
        answers.append(staged(found.join(names, "query").select("asked", "rank", "id", "score"), "search-results"))
    found = reduce(DataFrame.union, answers) if answers else spark.createDataFrame([], f"asked {asked}, rank int, id {ids}, score long")
    return found.select(F.col("asked").alias(query_col), "rank", F.col("id").alias(id_col), "score")
