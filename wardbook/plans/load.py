"""The load: run the gate and write the dimension, encounters and quarantine, then verify.

Every load writes its tables to a new folder and checks them there. Only when all
checks pass does a row in the ``loads`` table make them current, so a refused or
broken load leaves the earlier tables and their condition names as they were, and
readers of an earlier load can go on. The checks read the written tables back, not
the job's memory:

* no clean encounter references a condition id missing from the dimension;
* the written encounter count equals the gate's kept-line count;
* joining encounters to the dimension neither adds nor loses rows;
* the dimension has the expected number of rows and unique ids.

A failed check raises :class:`LoadCheckError`.

Encounters are stored by admission month, so :func:`encounters_between` reads only the
months of a date range.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans.ingest import encounter_table, run_gate, with_encounter_ids
from wardbook.schema import ENCOUNTER_COLUMNS, EXPECTED_CONDITIONS
from wardbook.sources.tables import require_columns

# Columns that make two encounters the same admission record (ids and lineage aside).
RETAINED_COLUMNS = tuple(c for c in ENCOUNTER_COLUMNS if c not in ("encounter_id", "source_file", "line_no"))

ENCOUNTERS = "encounters"
DIMENSION = "ref_medical_condition"
QUARANTINE = "quarantine"
LOADS = "loads"
#: The partition column of the stored encounters.
MONTH = "admission_month"


class LoadCheckError(RuntimeError):
    """A post-load integrity check failed."""


@dataclass(frozen=True)
class LoadResult:
    out_dir: str
    report: dict[str, int]
    checks: list[tuple[str, int, int, bool]]

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"


def table_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def new_load(store: str) -> str:
    """A folder for the tables of one load."""
    return table_path(store, f"load-{uuid4().hex}")


def accept(spark: SparkSession, store: str, folder: str) -> None:
    """Make the tables in ``folder`` the current ones of ``store``, all at once."""
    accepted = spark.createDataFrame([(folder, time.time_ns())], "folder string, loaded_at long")
    accepted.coalesce(1).write.mode("append").parquet(table_path(store, LOADS))


def replace_table(df: DataFrame, store: str, table: str) -> DataFrame:
    """Make ``df`` the only table of ``store``, in place of what was there; returns it read back."""
    folder = new_load(store)
    df.write.parquet(table_path(folder, table))
    accept(df.sparkSession, store, folder)
    return df.sparkSession.read.parquet(table_path(folder, table))


def write_encounters(encounters: DataFrame, out_dir: str) -> None:
    """Write encounters by admission month; the files of a large month are shared between tasks."""
    by_month = encounters.withColumn(MONTH, F.date_format("admission_date", "yyyy-MM")).hint("rebalance", MONTH)
    by_month.write.mode("overwrite").partitionBy(MONTH).parquet(table_path(out_dir, ENCOUNTERS))


def write_dimension(dimension: DataFrame, out_dir: str) -> DataFrame:
    """Write the condition dimension (replacing earlier contents) and return it read back."""
    path = table_path(out_dir, DIMENSION)
    dimension.write.mode("overwrite").parquet(path)
    return dimension.sparkSession.read.parquet(path)


def enrich(encounters: DataFrame, dimension: DataFrame) -> DataFrame:
    """Encounters with condition name and category; the dimension key is unique, so no fan-out."""
    return encounters.join(dimension, "condition_id", "inner")


def verify(spark: SparkSession, out_dir: str, kept_rows: int) -> list[tuple[str, int, int, bool]]:
    """Integrity checks on the written tables: (check, expected, actual, ok) per check.

    One pass joins the written encounters to the written dimension (broadcast:
    a few rows) and counts rows, orphans and joined rows together; a second
    tiny pass counts the dimension's rows and distinct ids.
    """
    enc = spark.read.parquet(table_path(out_dir, ENCOUNTERS)).select("condition_id")
    dim = spark.read.parquet(table_path(out_dir, DIMENSION))
    keys = dim.select(F.col("condition_id").alias("_dim_id"))
    joined = enc.join(keys, enc["condition_id"] == keys["_dim_id"], "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_dim_id").isNull()).alias("orphans"),
        F.count_if(F.col("_dim_id").isNotNull()).alias("matched"),
    ).first()
    dim_stats = dim.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("condition_id").alias("ids")).first()
    # with unique dimension ids, matched rows are the rows of the enriched view
    enriched = counts["matched"] if dim_stats["rows"] == dim_stats["ids"] else enrich(enc, dim).count()
    checks = [
        ("fk_orphan_rows", 0, counts["orphans"]),
        ("loaded_rows", kept_rows, counts["rows"]),
        ("enriched_rows", counts["rows"], enriched),
        ("duplicate_dimension_keys", 0, dim_stats["rows"] - dim_stats["ids"]),
        ("dimension_rows", EXPECTED_CONDITIONS, dim_stats["rows"]),
    ]
    return [(name, int(exp), int(act), int(exp) == int(act)) for name, exp, act in checks]


def load_encounters(
    admissions: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    normalise_case: bool = False,
    strict: bool = True,
    drop_exact_duplicates: bool = False,
) -> LoadResult:
    """Check columns, gate the intake, write all three tables, verify them, make them current, and report counts.

    The result's ``out_dir`` is the folder of this load; :func:`read_table` on
    ``out_dir`` finds the latest accepted one.

    The gated frame is persisted for the duration of the load so the intake is
    parsed once for the encounters, the quarantine and the report; it is
    released before returning. ``drop_exact_duplicates`` keeps one of each set
    of encounters equal in every stored column except ids and lineage (off by
    default: a line delivered twice then counts twice, as the report does);
    the report then also gives ``exact_duplicates_dropped``.
    """
    spark = admissions.sparkSession
    require_columns(admissions)
    store, out_dir = out_dir, new_load(out_dir)
    base = run_gate(admissions, catalog, normalise_case)
    dim = write_dimension(base.dimension, out_dir)
    gate = run_gate(admissions, normalise_case=normalise_case, dimension=dim).persisted()
    try:
        report = {r["measure"]: int(r["row_count"]) for r in gate.report().collect()}
        clean = gate.clean
        loaded = report["kept_rows"]
        if drop_exact_duplicates:
            clean = clean.dropDuplicates(list(RETAINED_COLUMNS))
            loaded = clean.count()
            report["exact_duplicates_dropped"] = report["kept_rows"] - loaded
        # the gated lines are persisted already; numbering stores every column that it is given
        clean = clean.drop("condition_name", "condition_category")
        write_encounters(encounter_table(with_encounter_ids(clean, cache_input=False)), out_dir)
        gate.quarantine.write.mode("overwrite").parquet(table_path(out_dir, QUARANTINE))
    finally:
        gate.release()
    checks = verify(spark, out_dir, loaded)
    failed = [c for c in checks if not c[3]]
    if strict and failed:
        raise LoadCheckError("load checks failed: " + ", ".join(f"{n} expected {e} got {a}" for n, e, a, _ in failed))
    accept(spark, store, out_dir)
    return LoadResult(out_dir, report, checks)


def current_load(spark: SparkSession, out_dir: str) -> str:
    """The folder of the latest accepted load, or ``out_dir`` itself if its tables were written there directly."""
    try:
        loads = spark.read.parquet(table_path(out_dir, LOADS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return out_dir
    return loads.agg(F.max_by("folder", "loaded_at")).first()[0]


def read_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the latest accepted load."""
    return spark.read.parquet(table_path(current_load(spark, out_dir), table)).drop(MONTH)


def encounters_between(spark: SparkSession, out_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """The stored encounters admitted from ``first`` to ``last``; other months aren't read."""
    stored = spark.read.option("inferSchema", False).parquet(table_path(current_load(spark, out_dir), ENCOUNTERS))
    months = F.col(MONTH).cast("string").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
    return stored.where(months & F.col("admission_date").between(first, last)).drop(MONTH)


def try_load(admissions: DataFrame, catalog: DataFrame, store: str, **options) -> LoadResult | None:
    """:func:`load_encounters`, or ``None`` if the tables were refused, which leaves the store as it was.

    Tables are refused for failed checks and for kept lines with unknown conditions.
    Any other error is raised.
    """
    try:
        return load_encounters(admissions, catalog, store, **options)
    except LoadCheckError:
        return None
    except PySparkException as error:
        if "[USER_RAISED_EXCEPTION]" not in str(error):
            raise
        return None


def encounters_by_condition(spark: SparkSession, store: str) -> DataFrame:
    """Stored encounters per stored condition, as any reader of the store finds them."""
    stored = enrich(read_table(spark, store, ENCOUNTERS), read_table(spark, store, DIMENSION))
    return stored.groupBy("condition_id", "condition_name").agg(F.count("*").alias("encounter_count"))


def reload_attempts(admissions: DataFrame, catalogs: Sequence[DataFrame], store: str) -> DataFrame:
    """Load once for each catalog into one store; after each attempt, count what the store holds.

    The first attempt must be accepted. Later ones may be refused and then change nothing.
    """
    spark, found = admissions.sparkSession, []
    for attempt, catalog in enumerate(catalogs, 1):
        load = load_encounters if attempt == 1 else try_load
        accepted = load(admissions, catalog, store) is not None
        held = encounters_by_condition(spark, store)
        found.append(held.select(F.lit(attempt).alias("attempt"), F.lit(accepted).alias("accepted"), *held.columns))
    return reduce(DataFrame.union, found)
