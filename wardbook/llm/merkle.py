"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

The rows of each group form a tree in the order of their ids, and the groups'
trees form one tree above them. Leaves are cut into aligned blocks of a power of
the fanout. Each block hashes its own subtree; then blocks exchange what they have
as in a butterfly: in each round the members of ``fanout`` neighbouring subtrees
send each other the root of their subtree, one message for each receiver, and every
block hashes the common ancestor for itself. After the last round each block holds
the root and all siblings on its way up, so nothing has to travel down the tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import staged
from wardbook.operators.ranking import sequential_ids

#: Levels of the tree that one block covers: 729 leaves with a fanout of three.
BLOCK_LEVELS = 6

_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in lowercase hex, each as its length in bytes, ``:`` and text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _subtree(leaves: list[str], fanout: int, levels: int) -> list[list[str]]:
    """The nodes of each level over some leaves, up to one node and through ``levels`` levels at least."""
    found = [leaves]
    while len(found[-1]) > 1 or len(found) <= levels:
        below = found[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        found.append([sha256(run.encode()).hexdigest() for run in runs])
    return found


def _block_tree(block: pa.Table, at: int, fanout: int, levels: int) -> list[list[str]]:
    # A first block that isn't full is the whole tree, which ends at one node. Later blocks are as high as the first.
    return _subtree(block.column("leaf").to_pylist(), fanout, levels if at else 0)


def _block_roots(fanout: int, levels: int):
    def root(key: tuple, block: pa.Table) -> pa.Table:
        tree, at = key
        top = _block_tree(block.sort_by("place"), at.as_py(), fanout, levels)[-1]
        return pa.table({"tree": [tree.as_py()], "at": [at.as_py()], "node": top})

    return root


def _exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """The root and the siblings on the way there for every node ``(tree, at, node)``, numbered from 0 in each tree."""
    widths = nodes.groupBy("tree").agg(F.count("*").alias("width"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    state = staged(nodes.join(widths, "tree").withColumn("proof", nothing), "tree-nodes")
    most = state.agg(F.max("width")).first()[0] or 0
    span = 1
    while span < most:
        state = staged(_exchange_round(state, fanout, span), "tree-nodes")
        span *= fanout
    return state


def _exchange_round(state: DataFrame, fanout: int, span: int) -> DataFrame:
    """One round: subtrees of ``span`` nodes swap their roots with their neighbours under the same parent.

    Every node has the root of its own subtree. A node sends it to the node at its
    own place in each neighbour; where the own subtree is the shorter one, its nodes
    take turns, so each receiver still gets one message.
    """
    at, digit = F.col("at"), F.floor(F.col("at") / span) % fanout
    low, start = at % span, at - at % (span * fanout)
    size = [F.greatest(F.lit(0), F.least(F.lit(span), F.col("width") - start - i * span)) for i in range(fanout)]
    own = F.least(F.lit(span), F.col("width") - start - digit * span)
    to = [
        F.when((digit != i) & (low < n), F.sequence(start + i * span + low, start + i * span + n - 1, own))
        for i, n in enumerate(size)
    ]
    to = F.concat(F.array(at), *[F.coalesce(t, F.array().cast("array<bigint>")) for t in to])
    sent = state.select("tree", "width", "node", "proof", at.alias("sender"), digit.alias("digit"), F.explode(to).alias("at"))
    heard = sent.groupBy("tree", "at").agg(
        F.max("width").alias("width"),
        F.max(F.when(F.col("sender") == at, F.col("proof"))).alias("proof"),
        *[F.max(F.when(F.col("digit") == i, F.col("node"))).alias(f"child{i}") for i in range(fanout)],
    )
    children = [F.col(f"child{i}") for i in range(fanout)]
    before = F.concat_ws("", *[F.when(digit > i, c) for i, c in enumerate(children)])
    after = F.concat_ws("", *[F.when(digit < i, c) for i, c in enumerate(children)])
    growing = F.col("width") > span
    return heard.select(
        "tree",
        "at",
        F.when(growing, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("child0")).alias("node"),
        "width",
        F.when(growing, F.array_append("proof", F.struct(before.alias("before"), after.alias("after")))).otherwise(F.col("proof")).alias("proof"),
    )


def _proofs(fanout: int, levels: int, kept: list[str]):
    """Every leaf of a block with its siblings inside the block and those that the block has acquired."""

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        (above,) = above.to_pylist()
        inside = _block_tree(block, above["at"], fanout, levels)[:-1]
        upper_before = [s["before"] for s in above["proof"]]
        upper_after = [s["after"] for s in above["proof"]]
        before, after = [], []
        for leaf in range(block.num_rows):
            for nodes in inside:
                first = leaf - leaf % fanout
                before.append("".join(nodes[first:leaf]))
                after.append("".join(nodes[leaf + 1 : first + fanout]))
                leaf //= fanout
            before += upper_before
            after += upper_after
        height = len(inside) + len(upper_before)
        siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(range(0, height * block.num_rows + 1, height) if height else [0] * (block.num_rows + 1), pa.int32())
        columns = {name: block.column(name) for name in kept}
        columns |= {name: pa.array([above[name]] * block.num_rows, pa.string()) for name in ("subroot", "root")}
        return pa.table(columns | {"proof": pa.ListArray.from_arrays(ends, siblings).cast(_PROOF)})

    return prove


def manifest(
    docs: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    carried: Mapping[str, Column] | None = None,
    fanout: int = 3,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The Merkle tree over all rows: for each row its leaf, its proof and the digests above it.

    A leaf is the :func:`record_digest` of ``columns``. In each group the leaves
    stand in ascending order of their ids. As long as there are several nodes, every
    ``fanout`` consecutive ones, the last run perhaps fewer, become the SHA-256 of
    their joined hex digests; what remains is the group's ``subroot``. The subroots in
    the order of their groups, a missing group first and the others by their bytes,
    lead to ``root`` in the same way.

    Returns one row per input row: the id, ``leaf``, the ``carried`` expressions,
    ``subroot``, ``root`` and ``proof``, the digests before and after the row's own
    node on each level. :func:`folded_root` checks a leaf with it.

    Missing ids come first in their group; rows that share an id are ordered by
    their leaves, and repeated rows are leaves of their own. An empty table has no
    rows and no root. Columns that aren't named are ignored.
    """
    carried = carried or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaf = record_digest(*[F.col(c) for c in columns])
    digests = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("leaf"), F.struct(F.lit(0), *[c.alias(n) for n, c in carried.items()]).alias("carried"))
    placed = sequential_ids(staged(digests, "leaves"), ["id", "leaf"], "place", ["tree"], start=0, cache_input=False)
    size = fanout**block_levels
    placed = staged(placed.withColumn("at", F.floor(F.col("place") / size)), "placed-leaves")

    blocks = placed.select("tree", "at", "place", "leaf").groupBy("tree", "at").applyInArrow(_block_roots(fanout, block_levels), "tree string, at long, node string")
    blocks = _exchanged(staged(blocks, "block-roots"), fanout)

    subroots = blocks.where("at = 0").select("tree", F.col("node").alias("subroot"))
    subroots = staged(sequential_ids(subroots, ["tree"], "at", start=0, cache_input=False), "subroots")
    top = _exchanged(subroots.select(F.lit("").alias("tree"), "at", F.col("subroot").alias("node")), fanout)
    top = subroots.join(top.select("at", F.col("node").alias("root"), F.col("proof").alias("last")), "at").drop("at")
    above = blocks.join(top, "tree").select("tree", "at", "subroot", "root", F.concat("proof", "last").alias("proof"))

    kept = ["id", "leaf", "carried"]
    types = {f.name: f.dataType.simpleString() for f in placed.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", subroot string, root string, proof array<struct<before:string,after:string>>"
    proven = placed.groupBy("tree", "at").cogroup(staged(above, "upper-proofs").groupBy("tree", "at")).applyInArrow(_proofs(fanout, block_levels, kept), schema)
    return proven.select(F.col("id").alias(id_col), "leaf", *[F.col("carried")[n].alias(n) for n in carried], "subroot", "root", "proof")
