"""The ingest gate and its running counts as Structured Streaming jobs.

Intake files land in a folder as they arrive; a stream picks them up in
arrival order, any number of files per micro-batch. Progress is kept in a
checkpoint folder, and every sink write is keyed by the batch id and
replaces that batch's earlier output, so a stop and restart neither skips nor
repeats a batch.
"""

from wardbook.streaming.intake import (
    intake_stream,
    read_stream_table,
    start_ingest_stream,
    start_monthly_counts_stream,
    start_reject_counts_stream,
)

__all__ = [
    "intake_stream",
    "read_stream_table",
    "start_ingest_stream",
    "start_monthly_counts_stream",
    "start_reject_counts_stream",
]
