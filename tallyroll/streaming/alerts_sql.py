"""DuckDB reference queries for the alert streams' output after all files are processed."""

from tallyroll.plans.common_sql import AUDITED, IDENTIFIED

STREAM_TYPO_ALERTS = f"WITH {AUDITED} SELECT * FROM typos"

STREAM_SHARED_ID_ALERTS = f"""
WITH {IDENTIFIED},
ordered AS (
    SELECT *, first(name) OVER (PARTITION BY id ORDER BY received_at, row_ord) AS first_name
    FROM identified)
SELECT id, first_name, first(name ORDER BY received_at, row_ord) AS second_name,
       first(row_ord ORDER BY received_at, row_ord) AS raised_by,
       count(DISTINCT [name]) + 1 AS name_count
FROM ordered WHERE name IS DISTINCT FROM first_name GROUP BY id, first_name
"""
