"""Ranked search equals scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from wardbook.llm import lexical_search
from wardbook.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, queries, k):
    found = [(id_, Counter(terms(text))) for id_, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holders = Counter(term for _, c in found for term in c)
    rows = []
    for query, text in queries:
        scored = []
        for id_, counts in found:
            score = 0
            for term in terms(text):
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * counts.total() * n_docs // n_terms)))
            if score:
                scored.append((-score, id_ is None, id_))
        rows += [(query, rank, id_, -score) for rank, (score, _, id_) in enumerate(sorted(scored)[:k], 1)]
    return rows


def key(row):
    return [(v is None, v or 0) for v in row]


@pytest.mark.parametrize("width, queries_at_once", [(1024, 5000), (4, 3)])
def test_equals_scoring_everything(spark, monkeypatch, width, queries_at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", queries_at_once)
    draw = random.Random(3)
    words = ["Été", "été", "A1", "a1", "x_y", "ab-cd", " ", "the", "THE", *(f"w{i}" for i in range(30))]
    text = lambda most: " ".join(draw.choices(words, k=draw.randint(0, most)))
    docs = [(i, text(40)) for i in range(2500)] + [(500, None), (501, ""), (502, "the " * 30_000), (None, "w1 w2"), (7, "w1 w2"), (7, "w1 w2")]
    queries = [(i, text(12)) for i in range(8)] + [(90, None), (91, "..."), (92, "w1 w1 w2")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(2)
    found = ranked_search(table, spark.createDataFrame(queries, "item_id long, text string"), k=5, width=width)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute(docs, queries, 5), key=key)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    full = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert ranked_search(empty, full).count() == ranked_search(full, empty).count() == 0
