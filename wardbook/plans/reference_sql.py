"""Reference SQL (DuckDB dialect) stating what many of the jobs return.

Each ``sql/<job>.sql`` file holds the body of one query; it is composed after
``sql/_gate.sql``, which restates the ingest gate in plain SQL (CTEs ``dim``,
``tagged`` and ``clean``); the Title Case variant of the load is composed
after ``sql/_gate_title_case.sql``. The statements read the intake tables as views
named ``admission_records``, ``condition_catalog`` and ``dashboard_requests``.
They are an independent statement of the expected results, used by the tests
to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

GATE_FILE = "_gate.sql"
# Jobs whose statement is composed after another gate.
GATE_FOR = {"ingest_title_case_variant": "_gate_title_case.sql"}


def _read(name: str) -> str:
    return resources.files("wardbook.plans").joinpath("sql", name).read_text()


def statement(job: str) -> str:
    """The complete SQL statement for one job."""
    return _read(GATE_FOR.get(job, GATE_FILE)).rstrip() + "\n" + _read(f"{job}.sql")


def reference_sql() -> dict[str, str]:
    """Job name -> complete SQL statement, for every job that has one."""
    folder = resources.files("wardbook.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: statement(n) for n in names}
