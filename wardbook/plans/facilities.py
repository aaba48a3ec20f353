"""Facility names as users meet them: search suggestions and spellings of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.plans.dashboard import hospital_counts


def search_suggestions(enc: DataFrame, k: int = 10) -> DataFrame:
    """For every beginning of a lower-cased facility name, the ``k`` matching names with the most encounters.

    Equal counts rank by name. Every task keeps its ``k`` best names per beginning
    before anything is shuffled, so short beginnings that match most names stay small.
    """
    names = hospital_counts(enc.where("hospital_name <> ''")).withColumn("_lower", F.lower("hospital_name"))
    typed = names.withColumn("_end", F.explode(F.sequence(F.lit(1), F.char_length("_lower"))))
    typed = typed.select(F.substring("_lower", F.lit(1), F.col("_end")).alias("typed_text"), "hospital_name", "encounter_count")
    best = Window.partitionBy("typed_text").orderBy(F.desc("encounter_count"), "hospital_name")
    ranked = typed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("typed_text", "position", "hospital_name", "encounter_count")


def name_variants(enc: DataFrame) -> DataFrame:
    """Facilities whose encounters are split over several spellings, with the most frequent spelling.

    Spellings belong together if they are equal in lower case with every run of spaces,
    tabs and line breaks as one space. One row per spelling; on a tie the first by name
    is preferred. Encounters are counted per name first, so only names are compared.
    """
    key = F.regexp_replace(F.lower("hospital_name"), r"[ \t\r\n]+", " ")
    names = hospital_counts(enc).withColumn("_facility", key)
    best = F.min(F.struct((-F.col("encounter_count")).alias("less"), F.col("hospital_name").alias("name")))
    facilities = names.groupBy("_facility").agg(
        F.count("*").alias("spellings"), best.alias("best"), F.sum("encounter_count").alias("facility_count")
    )
    several = facilities.where("spellings > 1").select("_facility", F.col("best.name").alias("preferred_name"), "facility_count")
    return names.join(several, "_facility").select("hospital_name", "encounter_count", "preferred_name", "facility_count")
