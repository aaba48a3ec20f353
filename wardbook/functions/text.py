"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of intake text: space and tab.
TRIM_CHARS = " \t"


def trim_ws(c: Column | str) -> Column:
    """Strip spaces and tabs from both ends; a blank value becomes '' (not null)."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(TRIM_CHARS))


def blank_to_null(c: Column) -> Column:
    """Null for values that are empty after trimming, else the trimmed value."""
    t = trim_ws(c)
    return F.when(t != "", t)


def title_case(c: Column | str) -> Column:
    """Title Case: a letter at the start or after white space is upper case, all others lower.

    ``'FEMALE'`` -> ``'Female'``, ``'emergency room'`` -> ``'Emergency Room'``,
    ``'AB+'`` -> ``'Ab+'``. The text is split after every white-space character,
    so tabs and line breaks start words as well as spaces do.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(col, r"(?<=\s)")
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(
                F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))
            ),
        ),
        "",
    )
