"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Patterns propose spans of each kind. Validators decide on their digits: Luhn for
payment cards, mod 97 for bank accounts, ranges for network addresses. Words just
before a span raise its score; kinds without a checksum of their own need them.

Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.spans import bound, joined, rank, with_matches

#: Countries by the length of their account numbers (IBAN), those that use them without being registered included.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|PS|SN|SV|TG",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
#: Possessive repeats and run starts keep the search linear on long runs without changing what matches.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = list(PATTERNS)
#: Kinds that are always reported; the others need ``LEAST_SCORE``.
CERTAIN = KINDS[:4]
#: Score of a valid span by itself, and words within ``NEAR`` characters before it that add ``CONTEXT_BONUS``.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": "mail|contact",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank",
    "national_id": "ssn|social security|national id|tax id",
}
NEAR, CONTEXT_BONUS, LEAST_SCORE = 40, 0.3, 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number without spaces passes the ISO 7064 check (remainder 1)."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(add(rest, char))) == 1


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.substring(F.concat(F.lit("000"), F.ltrim(part, F.lit("0"))), -3, 3) <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text: the id, and for each of ``KINDS`` an array of spans with value and score.

    A null text counts as empty and has none. Repeated rows and rows without an id
    are searched like any other. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    found = with_matches(texts, "_text", PATTERNS)

    def scored(kind: str) -> Column:
        def score(text: Column, span: Column) -> Column:
            # Taken by bytes, of which a character has at most four, since characters would be counted from the start of the text.
            near = F.substring(text, F.greatest(F.lit(1), span["byte"] + 1 - 4 * NEAR), F.least(span["byte"], F.lit(4 * NEAR)))
            before = F.right(near.cast("string"), F.lit(NEAR))
            bonus = F.when(before.rlike(rf"(?i)\b(?:{CONTEXT[kind]})"), CONTEXT_BONUS).otherwise(0.0)
            return span.withField("score", F.least(F.lit(1.0), F.lit(SCORES[kind]) + bonus))

        valid = F.filter(kind, lambda span: _valid(kind, span["value"]))
        spans = bound(F.col("_text").cast("binary"), lambda text: F.transform(valid, lambda span: score(text, span)))
        return spans if kind in CERTAIN else F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)

    return found.select(F.col("_id").alias(id_col), *[scored(kind).alias(kind) for kind in KINDS])


def personal_data_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a digest of the certain kinds and the list of all spans, for each row of :func:`personal_data`."""

    def by_kind(span: Column) -> tuple[Column, ...]:
        return rank(span["kind"], KINDS), span["start"]

    return found.select(
        id_col,
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(joined(F.concat(*CERTAIN), by_kind), 256).alias("base_sha256"),
        joined(F.concat(*KINDS), by_kind).alias("spans"),
    )
