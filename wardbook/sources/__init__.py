"""Readers for the intake tables and intake CSV files."""

from wardbook.sources.tables import (
    read_admission_records,
    read_condition_catalog,
    read_dashboard_requests,
    read_intake_csv,
    require_columns,
)

__all__ = [
    "read_admission_records",
    "read_condition_catalog",
    "read_dashboard_requests",
    "read_intake_csv",
    "require_columns",
]
