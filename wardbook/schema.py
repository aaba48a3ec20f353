"""Schemas and domain values of the encounter tables.

The values here define what a valid admission is; they are part of the
definition of the clean table, so they are listed plainly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw intake: lineage columns added when a file is received.
LINEAGE_COLUMNS = ("source_file", "line_no", "received_at")

# Raw intake columns a file must carry (the header of an intake CSV).
REQUIRED_RAW_COLUMNS = (
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
)

# Identity-like or unused intake fields: never stored in any output table.
DROPPED_RAW_COLUMNS = ("name", "doctor", "room_number", "medication")

# Intake fields kept (as read) in the quarantine table.
KEPT_RAW_COLUMNS = tuple(c for c in REQUIRED_RAW_COLUMNS if c not in DROPPED_RAW_COLUMNS)

RAW_ADMISSION_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in REQUIRED_RAW_COLUMNS]
)

# Allowed values, matched case-sensitively after trimming.
GENDERS = ("Male", "Female")
ADMISSION_TYPES = ("Emergency", "Urgent", "Elective")
TEST_RESULTS = ("Normal", "Abnormal", "Inconclusive")
CONDITION_CATEGORIES = ("Chronic", "Acute")
AGE_MIN, AGE_MAX = 0, 120

# Reject reasons, in the order the rules are applied.
REJECT_REASONS = ("structural", "constraint", "date_order", "los")

# Expected size of the curated condition dimension.
EXPECTED_CONDITIONS = 6

# Age bands of the demographic views: (label, lowest age, highest age or None).
AGE_GROUPS_5 = (
    ("0-17", 0, 17),
    ("18-34", 18, 34),
    ("35-49", 35, 49),
    ("50-64", 50, 64),
    ("65+", 65, None),
)
AGE_GROUPS_3 = (
    ("Pediatric (0-17)", None, 17),
    ("Adult (18-64)", 18, 64),
    ("Senior (65+)", 65, None),
)

# Columns of the clean encounter table, in output order.
ENCOUNTER_COLUMNS = (
    "encounter_id",
    "source_file",
    "line_no",
    "age",
    "gender",
    "blood_type",
    "condition_id",
    "hospital_name",
    "insurance_provider",
    "admission_date",
    "discharge_date",
    "length_of_stay_days",
    "admission_type",
    "billing_amount",
    "billing_is_valid",
    "test_result",
)

# Columns every result that lists single encounters carries.
ENCOUNTER_DETAIL_COLUMNS = (
    "source_file",
    "line_no",
    "age",
    "gender",
    "condition_name",
    "hospital_name",
    "insurance_provider",
    "admission_date",
    "admission_type",
    "billing_amount",
)

# Source order of intake lines: arrival, then file, then line.
SOURCE_ORDER = ("received_at", "source_file", "line_no")

# Longest accepted text filter value.
MAX_FILTER_LENGTH = 120
