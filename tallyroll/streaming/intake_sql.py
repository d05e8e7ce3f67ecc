"""DuckDB reference queries for the ingestion streams' output after all files are processed."""

from tallyroll.plans.common_sql import RECORDS, valid

STREAM_ROSTER_INTAKE = f"""
WITH {RECORDS} SELECT row_ord, source, name, id, NOT {valid("id")} AS queued FROM records
"""

# Streaming deduplication is nondeterministic: it may keep any one of an entry's duplicates.
COPIES_OF_ENTRIES = f"""
WITH {RECORDS}
SELECT source, name, id, recorded_at, list(row_ord) AS copies FROM records GROUP BY ALL
"""
