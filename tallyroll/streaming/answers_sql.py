"""DuckDB reference queries for the review streams' output after all files are processed."""

from tallyroll.plans.common_sql import (
    CORRECTIONS,
    DECIDED,
    RECORDS,
    SAME_NAME_AND_SOURCE,
    valid,
)

STREAM_APPLY_DECISIONS = f"""
WITH {RECORDS}, {DECIDED}
SELECT row_ord, old_id, decided_id AS id FROM decided WHERE old_id IS DISTINCT FROM decided_id
"""

STREAM_CORRECTION_TURNAROUND = f"""
WITH {RECORDS}, {CORRECTIONS}
SELECT row_ord, first(new_id ORDER BY submitted_at, new_id) AS new_id,
       min(epoch_us(submitted_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM records r LEFT JOIN (FROM corrections WHERE {valid("new_id")}) f
    ON {SAME_NAME_AND_SOURCE}
    AND submitted_at BETWEEN received_at AND received_at + INTERVAL 720 HOURS
WHERE NOT {valid("id")} GROUP BY row_ord
"""
