"""DuckDB reference queries for the incremental merge jobs, using a full recompute."""

from tallyroll.plans.common_sql import (
    AUDITED,
    DECISIONS,
    EDITED,
    PARTICIPANTS,
    participants_sql,
    typos_sql,
)

ROSTER_UPSERT = f"WITH {EDITED} SELECT * FROM edited_rows"

PARTICIPANT_TABLE_MERGE = f"""
WITH {PARTICIPANTS}, {EDITED}, {participants_sql("edited", "recounted")}
SELECT a.*, CASE WHEN b.occurrences IS NULL THEN 'added' WHEN a IS DISTINCT FROM b THEN 'changed'
                 ELSE 'same' END AS change
FROM recounted a LEFT JOIN participants b ON a.id IS NOT DISTINCT FROM b.id
"""

TYPO_ALERT_DELTA = f"""
WITH {AUDITED}, {EDITED}, {typos_sql("edited", "later")}
SELECT *, 'opened' AS change FROM (FROM later EXCEPT FROM typos)
UNION ALL
SELECT *, 'closed' FROM (FROM typos EXCEPT FROM later)
"""

ALERT_QUEUE_REFRESH = f"""
WITH {AUDITED}, {DECISIONS},
mentions AS (
    SELECT id_1, id_2, NULL AS answer FROM typos
    UNION ALL SELECT id, id, NULL FROM participants WHERE name_count > 1
    UNION ALL SELECT id_1, id_2, last(decision ORDER BY decided_at, decision_row)
              FROM sheet WHERE decision IS NOT NULL GROUP BY id_1, id_2)
SELECT id_1, id_2, max(answer) AS decision,
       CASE WHEN count(*) = 2 THEN 'decided' WHEN count(answer) = 1 THEN 'stale'
            ELSE 'open' END AS state
FROM mentions GROUP BY id_1, id_2
"""
