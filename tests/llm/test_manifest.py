"""The manifest's digests and proofs equal those of a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wardbook.llm import merkle
from wardbook.llm.merkle import folded_root, manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def expected(rows):
    """The subroot of each source and the root."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(row[1], []).append(leaf(*row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree(groups[s]) for s in order}
    return subroots, tree(list(subroots.values()))


def check(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "ignored") for r in rows], "doc_id long, source string, text string, root string").repartition(3)
    found = manifest(docs, COLUMNS, **options).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    subroots, root = expected(rows)
    source_of = {leaf(*r): r[1] for r in rows}
    assert sorted(r["leaf"] for r in found) == sorted(leaf(*r) for r in rows)
    for row in found:
        assert (row["subroot"], row["root"], row["folded"]) == (subroots[source_of[row["leaf"]]], root, root)


def test_one_block_for_each_source(spark):
    check(spark, [(i, ["a", "é", "Z", None, ""][i % 5], f"text {i}") for i in range(58)] + [(99, "alone", None)])


@pytest.mark.parametrize("n", [1, 3, 4, 10, 28, 29, 82, 100])
def test_blocks_exchange_their_roots(spark, n):
    # Blocks of three leaves, so that there are several rounds and short subtrees.
    check(spark, [(i, "big", f"text {i}") for i in range(n)] + [(1000 + i, "small", "") for i in range(5)], block_levels=1)


def test_missing_and_repeated_ids(spark):
    check(spark, [(None, "a", "x"), (None, "a", "y"), (None, None, None), (7, "a", "x"), (7, "a", "x"), (7, "a", "w")])


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "a", f"text {i}") for i in range(20)], "doc_id long, source string, text string")
    changed = merkle.record_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text")))
    found = manifest(docs, COLUMNS, carried={"received": changed})
    wrong = found.where(folded_root(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [4]


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, text string"), COLUMNS).count() == 0
