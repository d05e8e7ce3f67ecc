"""DuckDB reference queries for the exact count reports."""

from tallyroll.plans.common_sql import (
    AUDITED,
    CORRECTED,
    CORRECTIONS,
    DECISIONS,
    IDENTIFIED,
    PARTICIPANTS,
    RECORDS,
    SAME_NAME_AND_SOURCE,
    TYPO_GROUPS,
    classified,
    participants_sql,
    trim_sql,
    typos_sql,
    valid,
)

UNIQUE_COUNT = f"""
WITH {RECORDS}
SELECT count(*) AS entries, count(DISTINCT [id]) AS unique_ids,
       count(DISTINCT id) FILTER ({valid("id")}) AS valid_ids
FROM records
"""

PARTICIPANT_ROLLUP = f"""
WITH {PARTICIPANTS}
SELECT *, if(length(id) >= 5, 'Confirmado', 'Pendiente_Verificacion') AS status FROM participants
"""

MULTI_PROGRAM_DETAIL = f"""
WITH {PARTICIPANTS}
SELECT *, row_number() OVER (ORDER BY id NULLS LAST) AS position
FROM participants WHERE program_count > 1
"""

SINGLE_PROGRAM_PARTICIPANTS = f"""
WITH {PARTICIPANTS}
SELECT id, programs AS source, primary_name, occurrences, name_count
FROM participants WHERE program_count = 1
"""

PARTICIPATION_SUMMARY = f"""
WITH {PARTICIPANTS}
SELECT count(*) AS total,
       count(*) FILTER (program_count > 1) AS multi_program,
       round_even(1000 * multi_program / nullif(total, 0), 0) / 10 AS multi_pct,
       count(*) FILTER (program_count = 1) AS single_program,
       round_even(1000 * single_program / nullif(total, 0), 0) / 10 AS single_pct
FROM participants
"""

QUALITY_SUMMARY = f"""
WITH {AUDITED}, {classified()}
SELECT status, count(*) AS n,
       round_even(10000 * count(*) / (SELECT count(*) FROM participants), 0) / 100 AS pct
FROM classified GROUP BY status
"""

PROGRAM_REACH = f"""
WITH {AUDITED}, {classified()},
members AS (SELECT source, id, count(*) AS n FROM records GROUP BY ALL)
SELECT source, sum(n)::BIGINT AS entries, count(*) AS participants,
       count(*) FILTER (program_count = 1) AS exclusive,
       count(*) FILTER (status = 'Confirmado') AS confirmed,
       count(*) FILTER (status = 'En_Revision') AS in_review,
       count(*) FILTER (status = 'Pendiente_Verificacion') AS pending
FROM members m JOIN classified c ON m.id IS NOT DISTINCT FROM c.id GROUP BY source
"""

PROGRAM_OVERLAP = f"""
WITH {IDENTIFIED},
members AS (SELECT source, list(DISTINCT id) AS ids FROM identified GROUP BY source)
SELECT a.source AS source_1, b.source AS source_2, len(list_intersect(a.ids, b.ids)) AS shared,
       shared / (len(a.ids) + len(b.ids) - shared) AS jaccard
FROM members a JOIN members b ON a.source < b.source
"""

PROGRAM_COMBINATIONS = f"""
WITH {IDENTIFIED},
attended AS (
    SELECT string_agg(DISTINCT source, ', ' ORDER BY source) AS programs,
           count(DISTINCT source) AS program_count, count(*) AS n
    FROM identified GROUP BY id)
SELECT programs, program_count, count(*) AS participants, sum(n)::BIGINT AS entries
FROM attended GROUP BY ALL
"""

UNIQUE_COUNT_CUBE = f"""
WITH {IDENTIFIED},
placed AS (
    SELECT id, source, upper({trim_sql("town")}) AS town, year(recorded_at)::INT AS entry_year
    FROM identified)
SELECT grouping(source, town, entry_year)::INT AS totals_mask, source, town, entry_year,
       count(DISTINCT id) AS participants, count(*) AS entries
FROM placed GROUP BY CUBE (source, town, entry_year) HAVING count(*) > 0
"""

NEW_AND_RETURNING = f"""
WITH {IDENTIFIED},
visits AS (
    SELECT DISTINCT id, source,
           date_trunc('month', coalesce(recorded_at, received_at))::DATE AS month_start
    FROM identified),
judged AS (
    SELECT *,
           EXISTS (FROM visits e WHERE e.id = v.id AND e.month_start < v.month_start) AS seen,
           EXISTS (FROM visits e WHERE e.id = v.id AND e.month_start < v.month_start
                                   AND e.source = v.source) AS seen_here
    FROM visits v)
SELECT source, month_start, count(*) AS active, count(*) FILTER (NOT seen_here) AS new_to_program,
       count(*) FILTER (NOT seen) AS new_overall,
       (SELECT count(DISTINCT id) FROM visits e
        WHERE e.source = j.source AND e.month_start <= j.month_start) AS cumulative
FROM judged j GROUP BY source, month_start
"""

UNIQUE_COUNT_BY_STAGE = f"WITH {RECORDS}, {CORRECTED}" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(DISTINCT [{column}]) AS unique_ids,
           count(*) FILTER (NOT {valid(column)}) AS invalid_entries
    FROM {table}"""
    for stage, table, column in (
        ("raw", "roster_rows", "id"),
        ("cleaned", "records", "id"),
        ("decided", "decided", "decided_id"),
        ("backfilled", "corrected", "id"),
    )
)

STATUS_TRANSITIONS = f"""
WITH {AUDITED}, {classified()}, {CORRECTED}, {participants_sql("corrected", "recounted")},
{typos_sql("corrected", "later")}, {classified("recounted", "recounted", "later", "reclassified")}
SELECT coalesce(b.status, 'absent') AS status_before, coalesce(a.status, 'absent') AS status_after,
       count(*) AS n
FROM classified b FULL JOIN reclassified a ON a.id IS NOT DISTINCT FROM b.id GROUP BY ALL
"""

UNIQUE_COUNT_RANGE = f"""
WITH RECURSIVE {AUDITED}, {TYPO_GROUPS}
SELECT count(*) AS reported, count(*) FILTER ({valid("id")}) AS valid_ids,
       valid_ids - (SELECT count(DISTINCT id) FROM reachable WHERE other < id) AS low_count,
       coalesce(sum(if({valid("id")}, name_count, occurrences)), 0)::BIGINT AS high_count
FROM participants
"""

UNIQUE_COUNT_HISTORY = f"""
WITH {RECORDS}, {DECISIONS}, {CORRECTIONS},
months AS MATERIALIZED (
    SELECT DISTINCT date_trunc('month', time)::DATE AS month_start, month_start + INTERVAL 1 MONTH AS next
    FROM (SELECT received_at FROM records UNION SELECT decided_at FROM decisions
          UNION SELECT submitted_at FROM corrections) t(time)),
by_id AS (
    SELECT month_start, decision, old_id, min(new_id) AS target FROM decisions JOIN months ON decided_at < next
    GROUP BY ALL HAVING count(DISTINCT new_id) = 1),
by_name AS (
    SELECT month_start, name, source, min(new_id) AS target FROM corrections JOIN months ON submitted_at < next
    GROUP BY ALL HAVING count(DISTINCT new_id) = 1),
known AS MATERIALIZED (
    SELECT m.month_start, r.source, r.id AS old_id, coalesce(f.target, b.target, a.target, r.id) AS id
    FROM records r JOIN months m ON received_at < next
    LEFT JOIN (FROM by_id WHERE decision = 'Mantener_ID1') a
        ON a.month_start = m.month_start AND a.old_id IS NOT DISTINCT FROM r.id
    LEFT JOIN (FROM by_id WHERE decision = 'Mantener_ID2') b
        ON b.month_start = m.month_start AND b.old_id IS NOT DISTINCT FROM coalesce(a.target, r.id)
    LEFT JOIN by_name f ON f.month_start = m.month_start AND {SAME_NAME_AND_SOURCE})
SELECT month_start, coalesce(entries, 0) AS entries, coalesce(uncorrected_ids, 0) AS uncorrected_ids,
       coalesce(unique_ids, 0) AS unique_ids, coalesce(multi_program, 0) AS multi_program
FROM months
LEFT JOIN (SELECT month_start, count(*) AS entries, count(DISTINCT [old_id]) AS uncorrected_ids,
                  count(DISTINCT [id]) AS unique_ids
           FROM known GROUP BY ALL) USING (month_start)
LEFT JOIN (SELECT month_start, count(*) AS multi_program
           FROM (SELECT month_start FROM known GROUP BY month_start, id HAVING count(DISTINCT source) > 1)
           GROUP BY ALL) USING (month_start)
"""
