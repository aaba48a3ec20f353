"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to four bytes counts which bytes
followed. A text costs each language the bits that an arithmetic coder would need
with those statistics frozen: a byte seen after the longest known context costs its
share there, any other byte an escape to the next shorter context. The cheapest
language wins.

Since the statistics are frozen, the cost of a byte depends on five bytes only. The
trees are therefore flattened into one sorted table for each order, which holds the
costs under all languages side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import staged

ORDER = 4
_BLOCK = 1 << 20


def grams(text: str) -> Iterator[np.ndarray]:
    """Every byte of a text with the ``ORDER`` bytes before it, packed into integers, block by block."""
    data = np.frombuffer(b"\n" * ORDER + text.encode().lower(), np.uint8)
    for start in range(0, len(data) - ORDER, _BLOCK):
        part = data[start : start + _BLOCK + ORDER].astype(np.uint64)
        packed = np.zeros(len(part) - ORDER, np.uint64)
        for i in range(ORDER + 1):
            packed = packed << np.uint64(8) | part[i : i + len(packed)]
        yield packed


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Model:
    """Costs in bits for each language, from the counts of five-byte sequences."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages, width = languages, len(languages)
        self.seen, self.costs, self.contexts, self.escapes = [], [], [], []
        for order in range(ORDER + 1):
            short = gram & np.uint64((1 << 8 * (order + 1)) - 1)
            seen, at = np.unique(short, return_inverse=True)
            counts = np.bincount(at * width + language, n, len(seen) * width).reshape(-1, width)
            contexts, of = np.unique(seen >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, of, counts)
            np.add.at(distinct, of, counts > 0)
            size = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / size), 0.0)
            shorter = self.bits(seen & np.uint64((1 << 8 * order) - 1), order - 1)
            costs = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / size[of]), escape[of] + shorter)
            self.seen.append(seen)
            self.costs.append(costs.astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))

    def bits(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The cost of the last byte of each sequence under each language."""
        if order < 0:
            return np.full((len(packed), len(self.languages)), 8.0, np.float32)
        at, known = _find(self.seen[order], packed)
        found = self.costs[order][at]
        if not known.all():
            rest = packed[~known]
            at, there = _find(self.contexts[order], rest >> np.uint64(8))
            escape = np.where(there[:, None], self.escapes[order][at], 0)
            found[~known] = escape + self.bits(rest & np.uint64((1 << 8 * order) - 1), order - 1)
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The cheapest language and its probability if all are equally likely; ``und`` without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        total = sum(self.bits(part).sum(axis=0, dtype=np.float64) for part in grams(text))
        best = int(np.argmin(total))
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
            for part in grams(text):
                found, n = np.unique(part, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(n)), found.view(np.int64), n], ["language", "gram", "n"])


def language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400, max_chars: int = 20_000
) -> Model:
    """Learn from at most ``per_language`` texts of each language, the same ones on every run.

    Rows with a null id, text or language and texts over ``max_chars`` characters
    teach nothing. Without any text every prediction is ``und``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("language")).dropna()
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    usable = rows.where(F.length("text") <= max_chars).select("id", "language")
    chosen = staged(usable.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_language).drop("at"), "language-sample")
    counted = rows.join(chosen, ["id", "language"], "left_semi").select("language", "text")
    counted = counted.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()
    languages, place = np.unique(np.array(counted.column("language").to_pylist(), object).astype(str), return_inverse=True)
    return Model(languages.tolist(), place, counted.column("gram").to_numpy().view(np.uint64), counted.column("n").to_numpy())


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    return predict


def languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: the id, ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. Equal costs go
    to the language that sorts first. Repeated rows and rows without an id are
    judged like any other. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.mapInArrow(_predict(shared), f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)
