"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assigned credentials, access key ids and long hexadecimal runs.
Other candidate strings are judged by Shannon entropy in a window that slides over
them; only the counts of the character that enters and of the one that leaves are
taken at each step. Each class of characters has a threshold of its own, since
sixteen hexadecimal digits can never look as random as base-64. An allow list
keeps back strings that are random by design but no secrets.

Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.spans import joined, rank, with_matches

KINDS = ["assign", "access", "hex", "entropy"]
_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Minimum lengths are part of the patterns where a longer match can't start elsewhere.
PATTERNS = {
    "assign": _ASSIGNED + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
#: Stands for assigned credentials where other strings are searched: a code point that is never a character.
_TAKEN = "\uffff"
#: Whole strings only, also where a credential starts within one.
CANDIDATES = {"entropy": rf"(?:\G|(?<![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{{20,}}+(?!{_TAKEN})"}
#: Bits per character from which a window looks random: hexadecimal digits, and digits with lower case, upper case or both.
HEX_BITS, LOWER_BITS, UPPER_BITS, MIXED_BITS, WINDOW = 3.0, 3.5, 3.4, 3.9, 20
#: Identifiers and encodings that are public: UUIDs, alphabets and counting digits.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|abcdefgh|01234567|12345678|example"
#: Words as names have them, capitalised or not, with digits only at their ends; random strings change between classes more often.
_WORD = r"(?:[A-Z]{2,}(?![a-z])|[A-Z]?+[a-z]*+)[0-9]*+"
_NAMES = rf"{_WORD}(?:[/_-]++{_WORD}|[A-Z][a-z]++[0-9]*+)*+$"
NAMES, PATH = rf"^{_NAMES}", rf"^(?=/|(?:[^/]*+/){{3}}){_NAMES}"


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters of an ASCII string."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def times(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def step(state: Column, enters: Column) -> Column:
        # The window travels with the state, so a step costs the same wherever it is in the string.
        full = F.length(state["held"]) == window
        leaves = F.substring(state["held"], 1, 1)
        held = F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        gone, come = times(state["held"], leaves), times(held, enters)
        total = state["total"] + F.when(full, weight(gone - 1) - weight(gone)).otherwise(0.0) + weight(come + 1) - weight(come)
        bits = F.when(F.length(held) == window - 1, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], bits).alias("best"), F.concat(held, enters).alias("held"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit("").alias("held"))
    return F.aggregate(F.regexp_extract_all(value, F.lit("."), F.lit(0)), start, step, lambda state: state["best"])


def _random(value: Column) -> Column:
    digits, upper, lower = (value.rlike(chars) for chars in ("[0-9]", "[A-Z]", "[a-z]"))
    least = F.when(value.rlike("^[0-9a-fA-F]+$") & digits & (upper | lower), HEX_BITS).when(digits & upper & lower, MIXED_BITS)
    least = least.when(digits & lower & ~value.rlike(NAMES), LOWER_BITS).when(digits & upper & ~value.rlike(NAMES), UPPER_BITS)
    return least.isNotNull() & ~value.rlike(ALLOWED) & ~value.rlike(PATH) & (highest_entropy(value) >= least)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every text: the id, and for each of ``KINDS`` an array of spans with their values.

    Entropy spans that overlap a known form are left out. A null text counts as
    empty and has no secrets. Repeated rows and rows without an id are searched
    like any other. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    found = with_matches(texts, "_text", PATTERNS)

    def long(span: Column) -> Column:
        return F.length(F.regexp_replace(span["value"], "^" + _ASSIGNED, "")) >= 12

    hidden = F.transform("assign", lambda s: F.when(long(s), F.repeat(F.lit(_TAKEN), F.length(s["value"]))).otherwise(s["value"]))
    rest = F.zip_with(F.split("_text", PATTERNS["assign"], -1), hidden, lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
    found = found.withColumn("_rest", F.when(F.size("assign") > 0, F.array_join(rest, "")).otherwise(F.col("_text")))
    found = with_matches(found.withColumn("assign", F.filter("assign", long)), "_rest", CANDIDATES)
    # Other known forms lie within one string, as they consist of its characters.
    known = "|".join(PATTERNS[kind] for kind in ("access", "hex"))
    found = found.withColumn("entropy", F.filter("entropy", lambda s: ~s["value"].rlike(known) & _random(s["value"])))
    return found.select(F.col("_id").alias(id_col), *KINDS)


def secret_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a digest of the known forms and the list of all spans, for each row of :func:`secrets`."""

    def by_start(span: Column) -> tuple[Column, ...]:
        return span["start"], rank(span["kind"], KINDS)

    return found.select(
        id_col,
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(F.concat(*KINDS[:3]), by_start), 256).alias("base_sha256"),
        joined(F.concat(*KINDS), by_start).alias("spans"),
    )
