"""The dashboard filter set: six optional conjuncts over clean encounters.

A filter set is an argument, not data: it is validated in Python before any
plan is built and becomes one Column predicate. Absent or blank values add
nothing; present values match exactly (case-sensitive) against the clean,
trimmed values; the date range is inclusive on the admission date.

The same checks, expressed as Column expressions, validate whole tables of
stored filter requests (see :mod:`wardbook.plans.requests`).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.schema import ADMISSION_TYPES, GENDERS, MAX_FILTER_LENGTH

_LOOSE_DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\Z")

# Order in which filter problems are reported; the first one found wins.
FILTER_ERRORS = (
    "start_date_format",
    "end_date_format",
    "condition_too_long",
    "admission_type_unknown",
    "insurance_provider_too_long",
    "gender_unknown",
    "date_order",
    "condition_unknown",
    "insurance_provider_unknown",
)


class FilterError(ValueError):
    """A filter value failed validation; ``code`` is one of :data:`FILTER_ERRORS`."""

    def __init__(self, code: str, detail: str = ""):
        self.code = code
        super().__init__(f"{code}: {detail}" if detail else code)


def _clean_text(v: object) -> str | None:
    if v is None:
        return None
    s = str(v).strip(" \t")
    return s or None


def _parse_date(v: object, code: str) -> dt.date | None:
    if isinstance(v, dt.date):
        return v
    s = _clean_text(v)
    if s is None:
        return None
    m = _LOOSE_DATE.match(s)
    try:
        if not m:
            raise ValueError(s)
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        raise FilterError(code, repr(s)) from None


@dataclass(frozen=True)
class DashboardFilters:
    """Optional filters of every dashboard question; ``None`` means "no restriction"."""

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    condition: str | None = None
    admission_type: str | None = None
    insurance_provider: str | None = None
    gender: str | None = None

    @classmethod
    def parse(
        cls,
        values: Mapping[str, object] | None = None,
        known_conditions: set[str] | None = None,
        known_insurers: set[str] | None = None,
    ) -> DashboardFilters:
        """Build from raw text values; unknown keys are ignored, blank means absent.

        Raises :class:`FilterError` with the first failing check in the order of
        :data:`FILTER_ERRORS`. Membership in the known conditions and insurers is
        checked only when those sets are given.
        """
        values = dict(values or {})
        start = _parse_date(values.get("start_date"), "start_date_format")
        end = _parse_date(values.get("end_date"), "end_date_format")
        condition = _clean_text(values.get("condition"))
        admission_type = _clean_text(values.get("admission_type"))
        insurer = _clean_text(values.get("insurance_provider"))
        gender = _clean_text(values.get("gender"))
        if condition is not None and len(condition) > MAX_FILTER_LENGTH:
            raise FilterError("condition_too_long")
        if admission_type is not None and admission_type not in ADMISSION_TYPES:
            raise FilterError("admission_type_unknown", admission_type)
        if insurer is not None and len(insurer) > MAX_FILTER_LENGTH:
            raise FilterError("insurance_provider_too_long")
        if gender is not None and gender not in GENDERS:
            raise FilterError("gender_unknown", gender)
        if start is not None and end is not None and end < start:
            raise FilterError("date_order", f"{end} < {start}")
        if condition is not None and known_conditions is not None and condition not in known_conditions:
            raise FilterError("condition_unknown", f"{condition}; known: {', '.join(sorted(known_conditions))}")
        if insurer is not None and known_insurers is not None and insurer not in known_insurers:
            raise FilterError("insurance_provider_unknown", f"{insurer}; known: {', '.join(sorted(known_insurers))}")
        return cls(start, end, condition, admission_type, insurer, gender)

    def active(self) -> dict[str, object]:
        """Only the filters that are set."""
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}

    def predicate(self) -> Column:
        """The conjunction of the set filters over enriched clean encounters (``True`` if none)."""
        conds: list[Column] = []
        if self.start_date is not None:
            conds.append(F.col("admission_date") >= F.lit(self.start_date))
        if self.end_date is not None:
            conds.append(F.col("admission_date") <= F.lit(self.end_date))
        for name, column in (
            ("condition", "condition_name"),
            ("admission_type", "admission_type"),
            ("insurance_provider", "insurance_provider"),
            ("gender", "gender"),
        ):
            value = getattr(self, name)
            if value is not None:
                conds.append(F.col(column) == F.lit(value))
        pred = F.lit(True)
        for c in conds:
            pred = pred & c
        return pred

    def apply(self, encounters: DataFrame) -> DataFrame:
        return encounters.where(self.predicate()) if self.active() else encounters


NO_FILTERS = DashboardFilters()
