"""DuckDB reference queries for the exact values that the estimates are tested against."""

from tallyroll.plans.common_sql import IDENTIFIED, RECORDS, valid

EXACT_UNIQUE_COUNTS = f"""
WITH {IDENTIFIED}
SELECT source, date_trunc('month', coalesce(recorded_at, received_at))::DATE AS month_start,
       count(DISTINCT id) AS participants
FROM identified GROUP BY CUBE (source, month_start)
"""

EXACT_ID_COUNTS = f"""
WITH {RECORDS} SELECT id, count(*) AS entries, {valid("id")} AS is_valid FROM records GROUP BY id
"""

SORTED_ATTENDANCE = f"""
WITH {IDENTIFIED}
SELECT source, list(n ORDER BY n) AS entries
FROM (SELECT source, count(*) AS n FROM identified GROUP BY source, id) GROUP BY source
"""

SAMPLING_FRAME = f"""
WITH {IDENTIFIED},
homes AS (
    SELECT id, first(source ORDER BY source_ord, row_ord) AS source, count(*) AS occurrences
    FROM identified GROUP BY id)
SELECT id, source, count(*) OVER (PARTITION BY source) AS stratum_size, occurrences FROM homes
"""
