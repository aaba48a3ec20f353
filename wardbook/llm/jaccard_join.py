"""Near duplicates by an exact n-gram Jaccard join over grouped prefixes.

Every text becomes the set of its distinct word shingles in one order that all
texts share. Two sets similar enough must then share a shingle within their
prefixes, the first few of each. Sets with the same prefix and size form a group;
groups are joined on prefix shingles, group pairs that cannot reach the threshold
are dropped, and the members of the rest are verified on their whole sets.

The shared order puts shingles that repeat across texts last. It only decides
how many candidates there are, never which links are found.

Only components are asked for, so members that are connected already need no
more comparisons. A first pass compares each group with one partner for every
prefix shingle: the text with the fewest rarer shingles before it, so of many edited
copies the one closest to the rest. A second compares everything that still shares a
shingle across two components. A cluster of n copies thus costs about n comparisons,
not n².
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.components import components
from wardbook.llm.tables import staged, tidy
from wardbook.llm.words import sequence_hashes, word_hashes

#: Shingles counted together, and the most common shingles that the order knows (12 MB).
_COUNTED, _KNOWN = 1 << 21, 1 << 20
#: Bits of a set's outline, in whole numbers of 64. Sets of over twice as many shingles are too full to be told apart.
_OUTLINE = 2048


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The sorted distinct shingles of a text; shorter texts have their whole sequence as one."""
    words = word_hashes((text or "").encode().lower())
    return np.unique(sequence_hashes(words, min(length, len(words)))) if len(words) else words


def needed(size: int, percent: int) -> int:
    """Fewest shingles that a set of this size shares with any set similar enough."""
    return -(-percent * size // 100)


def _repeated(length: int):
    """Shingles that occur in several texts read by one task, with their counts there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
            # Sorted in place, as every task's worker holds a block.
            found = np.concatenate(sets)
            sets.clear()
            found.sort()
            same = np.concatenate([[False], found[1:] == found[:-1], [False]])
            first = np.flatnonzero(same[1:] & ~same[:-1])
            last = np.flatnonzero(same[:-1] & ~same[1:])
            return pa.RecordBatch.from_arrays([found[first].view(np.int64), last - first + 1], ["shingle", "n"])

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), length))
                size += len(held[-1])
                if size >= _COUNTED:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return count


def common_shingles(docs: DataFrame, text_col: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that repeat most, sorted, and the binary logarithm of their counts.

    All texts are counted, each task by itself first. At most ``_KNOWN`` shingles
    come back, cut at a power of two of the count.
    """
    found = docs.select(text_col).mapInArrow(tidy(_repeated(length)), "shingle long, n long")
    found = found.groupBy("shingle").agg(F.floor(F.log2(F.sum("n"))).alias("level"))
    found = staged(found, "repeated-shingles")
    least, total = 64, 0
    for level, n in sorted(found.groupBy("level").count().collect(), reverse=True):
        if total + n > _KNOWN:
            break
        least, total = level, total + n
    known = found.where(F.col("level") >= least).toArrow()
    shingles, levels = (known.column(c).to_numpy() for c in ("shingle", "level"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], levels.astype(np.int8)[order]


def outline(shingles: np.ndarray) -> np.ndarray:
    """Which of ``_OUTLINE`` parts of all shingles hold an odd number of the set's.

    Two sets differ by at least as many shingles as their outlines differ by bits.
    """
    odd = np.bincount((shingles % np.uint64(_OUTLINE)).astype(np.int64), minlength=_OUTLINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefixes(length: int, percent: int, common):
    """Set size, fingerprints of the whole set and of its prefix, its outline, and the prefix itself."""
    columns = ["id", "n_shingles", "set_id", "group_id", "outline", "prefix"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest, xxh3_128_digest

        known, levels = common.value
        for batch in batches:
            rows = []
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), length)
                whole, bits = xxh3_128_digest(found.tobytes()), outline(found)
                if len(known) and len(found):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    found = found[np.argsort(np.where(known[at] == found, levels[at], 0), kind="stable")]
                prefix = found[: len(found) - needed(len(found), percent) + 1] if len(found) else found
                group = xxh3_64_intdigest(prefix.tobytes(), len(found)) - 2**63
                rows.append((id_, len(found), whole, group, bits, prefix.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)] if rows else [pa.array([], t) for t in _TYPES],
                columns,
            )

    return describe


_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def _sets(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), length).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, _TYPES[-1])], ["id", "shingles"])

    return describe


def _similar(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of ids whose whole sets reach the threshold."""
    pairs = staged(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = docs.join(staged(wanted, "wanted"), "id", "left_semi").mapInArrow(tidy(_sets(length)), "id long, shingles array<long>")
    sets = staged(sets, "shingle-sets")
    first, second = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    return staged(joined.mapInArrow(tidy(verify), "a long, b long"), "similar")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of at least ``percent`` / 100.

    A-Z are lower-cased, words are runs without ASCII white space, and a text's
    set holds its distinct shingles of ``length`` words; a shorter text has its
    whole sequence as one. Returns one row per input row: the id, ``n_shingles``
    and ``component_id``, the smallest id reachable by links, itself included.

    A null text or one without words has no shingles and no links. Rows without
    an id are reported with a null component and link nothing. Rows that repeat
    an id count as one document whose texts are all its own. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(docs, "text", length))
    schema = "id long, n_shingles long, set_id binary, group_id long, outline array<long>, prefix array<long>"
    described = staged(docs.mapInArrow(tidy(_prefixes(length, percent, common)), schema), "prefixes")
    common.destroy()

    # One member stands for all texts with the same set, and one for all sets with the same prefix.
    linked = described.where("n_shingles > 0 and id is not null")
    same = linked.groupBy("set_id").agg(F.min("id").alias("member"), F.count("*").alias("n"))
    copies = staged(linked.select("id", "set_id").join(staged(same.where("n > 1"), "same-sets"), "set_id").where("id <> member"), "copies")
    single = linked.join(copies.select("id").distinct(), "id", "left_anti")
    members = staged(single.select("id", "group_id", "n_shingles"), "members")
    first = members.groupBy("group_id").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    within = members.join(staged(first.where("n > 1"), "groups"), "group_id").where("id <> first")
    within = staged(within.select(F.col("first").alias("a"), F.col("id").alias("b")), "group-members")

    # Prefix shingles that several members hold, be they of one group or of several. The first of a group stands for all of it.
    stands = copies.select("id", F.lit(0).alias("for")).union(within.select("b", F.lit(0))).union(within.select("a", F.lit(2)))
    stands = staged(stands.groupBy("id").agg(F.min("for").alias("for")), "represented")
    groups = linked.join(stands, "id", "left").withColumn("for", F.coalesce("for", F.lit(1))).where("for > 0")
    posted = groups.select("id", "group_id", F.col("n_shingles").alias("n"), "for", F.posexplode("prefix").alias("place", "shingle"))
    shared = posted.groupBy("shingle").agg(F.sum("for").alias("n_members")).where("n_members > 1")
    posted = posted.drop("for")
    posted = staged(posted.join(staged(shared.select("shingle"), "shared-shingles"), "shingle"), "shared-postings")

    # First pass: members with the first of their group, groups with one partner for each shingle.
    star = posted.groupBy("shingle").agg(F.min(F.struct("place", "id", "n")).alias("star"))
    star = star.select("shingle", F.col("star.id").alias("a"), F.col("star.n").alias("m"))
    near = posted.join(staged(star, "stars"), "shingle")
    near = _promising(near.where("id <> a").select("a", F.col("id").alias("b"), "n", "m"), percent)
    links = _similar(within.union(near).distinct(), docs, length, percent)

    # Second pass: whatever still shares a shingle across two components.
    found = components(links)
    placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component_id", "id"))
    placed = staged(placed.select("id", "group_id", "n_shingles", "component"), "placed")
    rest = _across(posted.select("shingle", "group_id", "place"), placed, percent)
    rest = _alike(rest, linked.select("id", "n_shingles", "outline"), percent)
    more = _similar(rest.join(links, ["a", "b"], "left_anti"), docs, length, percent)

    links = links.union(more).union(copies.select(F.col("member").alias("a"), F.col("id").alias("b")))
    found = components(links)
    return described.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _promising(met: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that may reach the threshold, from one row for each prefix shingle they share.

    Of the two sets, the one whose prefix ends first in the shared order has no
    more in common with the other than the shared part of its prefix and all that
    follows it.
    """
    low, high = F.least("n", "m"), F.greatest("n", "m")
    after = F.ceil(high * percent / 100) - 1
    reach = F.least(F.col("shared") + after, low)
    pairs = met.where(low * 100 >= high * percent).groupBy("a", "b", "n", "m").agg(F.count("*").alias("shared"))
    return pairs.where(reach * (100 + percent) >= (low + high) * percent).select("a", "b")


def _with_room(posted: DataFrame, percent: int) -> DataFrame:
    """The postings that may be the first shingle shared with a similar set.

    Too few shingles follow the others in their set to reach the threshold even
    with the smallest set of a similar size that has this shingle.
    """
    # Classes a little wider than the largest ratio of two similar sizes, so that these are at most one class apart.
    size_class = F.floor(F.log("n_shingles") / math.log(101 / percent))
    posted = posted.withColumn("class", size_class)
    least = posted.groupBy("shingle", "class").agg(F.min("n_shingles").alias("least"))
    around = F.explode(F.array(*[F.col("class") + i for i in (-1, 0, 1)])).alias("class")
    least = least.select("shingle", "least", around).groupBy("shingle", "class").agg(F.min("least").alias("least"))
    n, partner = F.col("n_shingles"), F.greatest("least", F.ceil(F.col("n_shingles") * percent / 100))
    room = (n - F.col("place")) * (100 + percent) >= (n + partner) * percent
    return posted.join(staged(least, "least-sizes"), ["shingle", "class"]).where(room).drop("class", "least")


def _across(posted: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in different components that share a prefix shingle.

    Components are paired first, so members of one component never meet.
    """
    at = staged(posted.join(placed, "group_id").drop("group_id"), "placed-postings")
    ends = at.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = staged(at.join(ends.where("low < high").select("shingle"), "shingle"), "mixed-postings")
    roomy = staged(_with_room(mixed, percent), "postings-with-room")
    held = roomy.select("shingle", "component").distinct()
    pairs = held.withColumnRenamed("component", "c").join(held.withColumnRenamed("component", "d"), "shingle").where("c < d")
    one = roomy.select("shingle", F.col("component").alias("c"), F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col("place").alias("i"))
    two = roomy.select("shingle", F.col("component").alias("d"), F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col("place").alias("j"))
    # The first shingle that two similar sets share leaves enough room behind it in both.
    room = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    near = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    met = pairs.join(one, ["shingle", "c"]).join(two, ["shingle", "d"]).where(room & near)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose outlines don't rule out that the sets reach the threshold."""
    pairs = staged(pairs, "met")
    wanted = staged(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "outlined")
    sets = staged(sets.join(wanted, "id", "left_semi"), "outlines")
    for c in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("outline").alias(f"outline_{c}")), c)
    differing = sum(F.bit_count(F.col("outline_a")[i].bitwiseXOR(F.col("outline_b")[i])) for i in range(_OUTLINE // 64))
    # At the threshold, the sets differ by this share of their joint size.
    return pairs.where(differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b").distinct()
