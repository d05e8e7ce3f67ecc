"""DuckDB reference queries for the count streams' output after all files are processed."""

from tallyroll.plans.common_sql import (
    EDITED,
    PARTICIPANTS,
    RECORDS,
    participants_sql,
    valid,
)

STREAM_PARTICIPANT_TABLE = f"WITH {PARTICIPANTS} SELECT * FROM participants"

STREAM_DAILY_COUNTS = f"""
WITH {RECORDS},
timed AS (
    SELECT source, id, coalesce(recorded_at, received_at) AS made_at,
           received_at > made_at + INTERVAL 720 HOURS AS late
    FROM records)
SELECT source, made_at::DATE AS entry_date, count(*) FILTER (NOT late) AS entries,
       count(DISTINCT id) FILTER (NOT late AND {valid("id")}) AS participants,
       count(*) FILTER (NOT late AND NOT {valid("id")}) AS invalid_entries,
       count(*) FILTER (late) AS late_entries
FROM timed GROUP BY 1, 2
"""

STREAM_PROGRAM_COUNTS = f"""
WITH {EDITED}, {participants_sql("edited")}
SELECT source, count(*) AS entries, count(DISTINCT [e.id]) AS participants,
       count(DISTINCT [e.id]) FILTER (program_count > 1) AS multi_program
FROM edited e JOIN participants p ON e.id IS NOT DISTINCT FROM p.id GROUP BY source
"""
