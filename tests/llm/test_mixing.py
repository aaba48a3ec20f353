"""Sources come near their targets, and targets equal a plain water-filling."""

import random

import numpy as np
import pytest

from wardbook.llm import mixing
from wardbook.llm.mixing import mixed, source_targets


def water_filling(sizes):
    """Targets by sharing the excess until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, excess = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while excess > 1e-9 and open_:
        units = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / units
        excess = 0.0
        for s in list(open_):
            if target[s] >= 3 * sizes[s]:
                excess += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 10_000, "b": 10, "c": 20, "Z": 300, None: 5, "": 0},
        {"one": 12},
        {"a": 0, None: 0},
    ],
)
def test_targets_share_what_is_above_a_limit(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(water_filling(sizes))


def documents(spark, n=900):
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)), ["a", "a", "b", None][i % 4], 1) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.mark.parametrize("block", [16, mixing.BLOCK])
def test_taken_words_come_near_the_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    docs = documents(spark)
    rows = {r["doc_id"]: r for r in mixed(docs.repartition(3)).collect()}
    assert len(rows) == docs.count()
    taken, target = {}, {}
    for doc in docs.collect():
        row = rows[doc["doc_id"]]
        assert row["size"] == len(doc["text"].split())
        # Documents of one source differ by one copy at most.
        rate = row["target"] / row["source_size"]
        assert row["copies"] in (int(rate), int(rate) + 1)
        taken[doc["source"]] = taken.get(doc["source"], 0) + row["copies"] * row["size"]
        target[doc["source"]] = row["target"]
    assert taken == pytest.approx(target, abs=2)
    assert sorted(mixed(docs.repartition(7)).collect()) == sorted(rows.values())


def test_the_flight_keeps_totals_and_chances():
    size, chance = np.arange(1.0, 61), np.full(60, 0.3)
    taken = np.zeros(60)
    for seed in range(2000):
        moved = mixing._flight(size, chance, np.random.default_rng(seed), 0)
        assert np.sum((moved > 1e-9) & (moved < 1 - 1e-9)) <= 2
        assert (moved.sum(), moved @ size) == pytest.approx((chance.sum(), chance @ size))
        taken += moved
    assert taken / 2000 == pytest.approx(chance, abs=0.06)


def test_odd_rows(spark):
    rows = [(None, "a b", "s"), (None, None, "s"), (1, "", None), (1, "a b \x0b c", None), (1, "a b \x0b c", None)]
    found = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r["size"] for r in found) == [0, 0, 2, 2, 2]
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
