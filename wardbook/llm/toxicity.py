"""Toxic texts by a support vector machine over a subsequence string kernel.

Two words are alike if they share letter subsequences; gaps are allowed and count
less the wider they are, so an insult with inserted or separated letters stays
close to its plain form. The kernel is approximated from a few landmark words
(Nyström's method), which makes the machine linear and scoring a table lookup.
It learns from the words of labelled sentences. The worst word of a text and the
number of its toxic words then make a probability, fitted on the labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import tidy
from wardbook.llm.words import word_blocks

#: Letters of a subsequence, the widest span it may have, and the weight of each letter skipped.
_LETTERS, _SPAN, _DECAY = 3, 5, 0.7
#: How fast the similarity of two words falls with the distance of their subsequences.
_SHARPNESS = 8.0
#: Words no more alike than this count as unlike (at this point the similarity is below 0.05).
_FAR = 0.6
#: Longer words are scored in overlapping parts of this length.
_PART = 24
_NOT_LETTERS = bytes(c for c in range(128) if not 97 <= c <= 122)
_SPACED = re.compile(rb"(?<![a-z\x80-\xff])(?:[a-z][^a-z\x80-\xff]{1,3}){2,}[a-z](?![a-z\x80-\xff])")
_KEPT_WORDS = 300_000


def _parts(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Words in parts of at most ``_PART`` bytes, and which word each part belongs to."""
    parts, of = [], []
    for i, word in enumerate(words):
        for start in range(0, max(1, len(word) - _PART // 2), _PART // 2):
            parts.append(word[start : start + _PART])
            of.append(i)
    return parts, np.array(of, np.int64)


def _subsequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the subsequence that starts at each letter of each word, whether there is one, its weight.

    Words have at most ``_PART`` bytes. They start and end with a boundary that
    counts as a letter; letters outside a-z count as one.
    """
    codes = np.array(words, f"S{_PART}").view(np.uint8).reshape(len(words), _PART).astype(np.int32)
    length = (codes > 0).sum(axis=1)
    width = int(length.max()) + 2
    text = np.zeros((len(words), width + _SPAN), np.int32)
    text[:, 1 : width - 1] = np.where(codes > 122, 27, np.maximum(codes - 96, 0))[:, : width - 2]
    text[:, 0] = text[np.arange(len(words)), length + 1] = 28
    for rest in combinations(range(1, _SPAN), _LETTERS - 1):
        code = text[:, :width]
        for step in rest:
            code = code * 29 + text[:, step : step + width]
        yield code, text[:, rest[-1] : rest[-1] + width] > 0, _DECAY ** (rest[-1] - _LETTERS + 1)


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weighted letter subsequences of short words, normalised: word number, subsequence, weight."""
    found, weights = [], []
    for code, there, weight in _subsequences(words):
        row, at = np.nonzero(there)
        found.append(row * 29**_LETTERS + code[row, at])
        weights.append(np.full(len(row), weight))
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    weight = np.bincount(place, np.concatenate(weights), len(keys))
    row, code = np.divmod(keys, 29**_LETTERS)
    return row, code, weight / np.sqrt(np.bincount(row, weight**2, len(words)))[row]


class Model:
    """Scores words against landmarks; learned by :func:`learn`."""

    def __init__(self, landmarks: list[bytes]):
        row, code, weight = subsequences(landmarks)
        self.table = np.zeros((29**_LETTERS, len(landmarks)), np.float32)
        self.table[code, row] = weight
        self.highest = self.table.max(axis=1)
        self.direction = np.zeros(len(landmarks))
        self.bias, self.weights = 0.0, (0.0, 0.0, -20.0)

    def near(self, words: list[bytes]) -> np.ndarray:
        """Which words may be more than ``_FAR`` alike to a landmark, by a bound that needs no landmark by itself."""
        shared, norm = np.zeros(len(words), np.float32), np.zeros(len(words), np.float32)
        for code, there, weight in _subsequences(words):
            shared += weight * np.where(there, self.highest[code], 0).sum(axis=1)
            norm += weight**2 * there.sum(axis=1)
        return shared > _FAR * np.sqrt(norm)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Similarity of each word to each landmark, 0 to 1; 0 for words that are too far apart to matter."""
        found = np.zeros((len(words), self.table.shape[1]), np.float32)
        near = np.flatnonzero(self.near(words))
        if len(near):
            row, code, weight = subsequences([words[i] for i in near])
            starts = np.searchsorted(row, np.arange(len(near)))
            alike = np.add.reduceat(self.table[code] * weight[:, None].astype(np.float32), starts, axis=0)
            found[near] = np.where(alike > _FAR, np.exp(_SHARPNESS * (alike - 1)), 0)
        return found

    def margins(self, words: list[bytes]) -> np.ndarray:
        """The machine's value of each word; above 0 it is on the toxic side."""
        parts, of = _parts(words)
        values = np.full(len(words), -np.inf)
        for start in range(0, len(parts), 4096):
            block = slice(start, start + 4096)
            np.maximum.at(values, of[block], self.kernel(parts[block]) @ self.direction + self.bias)
        return values

    def probability(self, evidence: tuple[float, float]) -> float:
        worst, many, offset = self.weights
        return float(1 / (1 + np.exp(-np.clip(worst * evidence[0] + many * evidence[1] + offset, -30, 30))))


def text_words(text: str | None) -> Iterator[set[bytes]]:
    """The distinct lower-case words of a text, block by block, without digits and punctuation.

    Letters set apart (``a-b-c`` or ``a b c``) also count as one word.
    """
    data = (text or "").encode().lower()
    for words in word_blocks(data):
        yield {word.translate(None, _NOT_LETTERS) for word in set(words)} - {b""}
    yield {run.translate(None, _NOT_LETTERS) for run in _SPACED.findall(data)}


def learn(texts: list[tuple[str, int]], toxic_share: float, landmarks: int = 64, clean_weight: float = 4.0, doubt: float = 10.0) -> Model:
    """Fit the machine on (text, label) pairs; ``toxic_share`` is the share of label 1 among all labels.

    A sentence with label 0 counts ``clean_weight`` times. Every word also counts as clean ``doubt`` times, so a
    few toxic texts that happen to hold a rare word, copies of each other perhaps, don't make it an insult.
    """
    toxic, clean = Counter(), Counter()
    for text, label in texts:
        for sentence in re.split(r"[.!?\n]+", text):
            (toxic if label else clean).update(set().union(*text_words(sentence)))
    if not toxic or not clean:
        return Model([b"a"])
    words = sorted(toxic.keys() | clean.keys())
    pro, con = (np.array([c[w] for w in words], float) for c in (toxic, clean))
    con = con * clean_weight + doubt
    # Landmarks: the words that speak most for label 1; what is unlike all of them is clean.
    chosen = np.argsort((con - pro) / np.sqrt(pro + con + 1), kind="stable")[:landmarks]
    model = Model([words[i][:_PART] for i in chosen])
    values, vectors = np.linalg.eigh(model.kernel([words[i][:_PART] for i in chosen]).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))

    short = [word[:_PART] for word in words]
    features = np.concatenate([model.kernel(short[i : i + 4096]) @ whiten for i in range(0, len(short), 4096)])
    features = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([1.0] * (features.shape[1] - 1) + [1e-6])
    solved = np.zeros(features.shape[1])
    for _ in range(20):  # Newton steps on the squared hinge loss
        value = features @ solved
        weight = pro * (value < 1) + con * (value > -1)
        target = pro * (value < 1) - con * (value > -1)
        solved = np.linalg.solve((features * weight[:, None]).T @ features + ridge, features.T @ target)
    model.direction, model.bias = whiten @ solved[:-1], solved[-1]

    design = np.column_stack([evidence(model, [text for text, _ in texts], {}), np.ones(len(texts))])
    labels = np.array([label for _, label in texts])
    weight = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    weight = weight / weight.mean()
    solved = np.zeros(3)
    for _ in range(50):  # logistic regression, held back where the labels part cleanly
        p = 1 / (1 + np.exp(-np.clip(design @ solved, -30, 30)))
        gradient = design.T @ (weight * (labels - p)) - solved
        step = np.linalg.solve((design * (weight * np.maximum(p * (1 - p), 0.01))[:, None]).T @ design + np.eye(3), gradient)
        solved = solved + np.clip(step, -1, 1)
    model.weights = tuple(map(float, solved))
    return model


def evidence(model: Model, texts: list[str | None], known: dict[bytes, float]) -> list[tuple[float, float]]:
    """For each text, the margin of its worst word and the logarithm of how many distinct words are toxic.

    ``known`` holds the margins of earlier words.
    """
    if len(known) > _KEPT_WORDS:
        known.clear()
    found = [set().union(*text_words(text)) for text in texts]
    if new := list(set().union(*found) - known.keys()):
        known.update(zip(new, model.margins(new).tolist(), strict=True))
    held = [[known[word] for word in words] for words in found]
    return [(max(values, default=model.bias), float(np.log1p(sum(value > 0 for value in values)))) for values in held]


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            scores = []
            for start in range(0, batch.num_rows, 128):
                texts = batch.column("text").slice(start, 128).to_pylist()
                scores += map(model.probability, evidence(model, texts, known))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return score


def toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = 1500, max_chars: int = 20_000
) -> Model:
    """Learn from ``labels`` (``id_col``, ``toxic``): at most ``per_label`` texts of each label.

    The sample is the same on every run. Texts over ``max_chars`` characters and
    rows with a null id, text or label teach nothing. Without texts of both labels
    every score is 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), "toxic").where("id is not null and toxic in (0, 1)")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(per_label) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * per_label rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= max_chars)
    rows = texts.join(chosen, "id").select("id", "text", "toxic").collect()
    return learn([(row.text, row.toxic) for row in sorted(rows)], share)


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A toxicity score from 0 to 1 for every row: the id and ``score``.

    Null and empty texts, and texts without letters, get the score of a text
    without any toxic word. Repeated rows and rows without an id are scored like
    any other. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.mapInArrow(tidy(_score(shared)), f"id {docs.schema['id'].dataType.simpleString()}, score double")
    return found.withColumnRenamed("id", id_col)
