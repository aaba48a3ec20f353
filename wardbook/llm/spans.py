"""Where patterns match in a text, with built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS = "array<struct<kind: string, start: int, end: int, value: string, byte: int>>"
#: Elements whose sizes are added up one by one; whole blocks of them are added first.
_BLOCK_BITS = 6


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum_before(sizes: Column) -> Column:
    """For each element, the sum of those before it, without a pass over the whole array for each."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def block(sizes: Column, number: Column, length: Column) -> Column:
        return F.slice(sizes, F.shiftleft(number, _BLOCK_BITS) + 1, length)

    def within(sizes: Column, firsts: Column) -> Column:
        full = F.lit((1 << _BLOCK_BITS) - 1)
        return F.transform(
            sizes, lambda _, i: F.get(firsts, F.shiftright(i, _BLOCK_BITS)) + total(block(sizes, F.shiftright(i, _BLOCK_BITS), i.bitwiseAND(full)))
        )

    def over_blocks(sizes: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.shiftright(F.size(sizes), _BLOCK_BITS))
        totals = F.transform(numbers, lambda number: total(block(sizes, number, F.lit(1 << _BLOCK_BITS))))
        firsts = bound(totals, lambda totals: F.transform(totals, lambda _, i: total(F.slice(totals, F.lit(1), i))))
        return bound(firsts, lambda firsts: within(sizes, firsts))

    return bound(sizes, over_blocks)


def with_matches(df: DataFrame, text: str, patterns: Mapping[str, str]) -> DataFrame:
    """Add one column per pattern, named by its kind: an array of matches, leftmost and without overlaps.

    A match has its ``kind``, ``start``, ``end`` and ``value``, and in ``byte`` where it
    starts in the UTF-8 text. ``start`` and ``end`` count code points from 0, ends
    exclusive. They are running sums of the lengths of the matches and of what lies
    between them, so a text without a match costs one search.
    """
    found = df.withColumns({kind: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for kind, p in patterns.items()})
    return found.withColumns({kind: _placed(F.col(text), kind, pattern) for kind, pattern in patterns.items()})


def _placed(text: Column, kind: str, pattern: str) -> Column:
    found = F.col(kind)
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def starts(matches: Column, length: Callable[[Column], Column]) -> Column:
        gaps = F.transform(matches, lambda m: length(m["between"]))
        before = _sum_before(F.transform(matches, lambda m: length(m["between"]) + length(m["value"])))
        return F.zip_with(before, gaps, lambda a, b: a + b)

    def spans(matches: Column) -> Column:
        placed = F.arrays_zip(
            F.transform(matches, lambda m: m["value"]).alias("value"),
            starts(matches, F.length).alias("start"),
            starts(matches, F.octet_length).alias("byte"),
        )
        return F.transform(
            placed,
            lambda m: F.struct(
                F.lit(kind).alias("kind"),
                m["start"].alias("start"),
                (m["start"] + F.length(m["value"])).alias("end"),
                m["value"].alias("value"),
                m["byte"].alias("byte"),
            ),
        )

    placed = bound(F.arrays_zip(between.alias("between"), found.alias("value")), spans)
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(_SPANS))


def joined(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    """The spans as ``kind:start:end``, comma-joined in the order of ``key``."""
    keyed = F.transform(
        spans,
        lambda s: F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key(s))], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["text"]), ",")


def rank(kind: Column, kinds: list[str]) -> Column:
    """The place of a kind in a list."""
    return F.array_position(F.array(*map(F.lit, kinds)), kind)
