"""How full the hospitals are: encounters in hospital on each day, in all and per facility.

An encounter is in hospital from its admission date up to, but not including, its
discharge date. Censuses are running sums of each day's admissions less discharges, so
no encounter is repeated for the days of its stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.running import running_totals


def _changes(enc: DataFrame, *keys: str) -> DataFrame:
    """Admissions and discharges per key and day; each encounter counts on two days."""
    moves = F.array(
        F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("admitted"), F.lit(0).alias("discharged")),
        F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged")),
    )
    totals = [F.sum("admitted").alias("admissions"), F.sum("discharged").alias("discharges")]
    return enc.select(*keys, F.inline(moves)).groupBy(*keys, "day").agg(*totals)


def daily_census(enc: DataFrame) -> DataFrame:
    """Admissions, discharges and census for every calendar day from the first admission to the last discharge."""
    changes = _changes(enc)
    first, last = F.min("admission_date"), F.max("discharge_date")
    calendar = enc.agg(F.sequence(first, last).alias("days")).select(F.explode("days").alias("day"))
    filled = calendar.join(changes, "day", "left").fillna(0, ["admissions", "discharges"])
    # The window sees one row per calendar day.
    census = F.sum(F.col("admissions") - F.col("discharges")).over(Window.orderBy("day"))
    return filled.select(F.col("day").alias("census_date"), "admissions", "discharges", census.alias("census"))


def peak_census(enc: DataFrame) -> DataFrame:
    """The most encounters that each facility held on one day, and the first such day.

    The sweep over a facility's days is shared between tasks, so one facility may hold
    any part of all encounters.
    """
    net = F.col("admissions") - F.col("discharges")
    census = running_totals(_changes(enc, "hospital_name").select("hospital_name", "day", net.alias("net")), ["hospital_name"], ["day"], "net", "census")
    # The greatest census, and of its days the one that lies furthest back.
    peak = F.max(F.struct("census", (-F.unix_date("day")).alias("back")))
    return census.groupBy("hospital_name").agg(peak.alias("peak")).select(
        "hospital_name",
        F.col("peak.census").alias("peak_census"),
        F.date_from_unix_date(-F.col("peak.back")).alias("first_peak_date"),
    )
