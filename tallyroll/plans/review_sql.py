"""DuckDB reference queries for the jobs that process returned review sheets."""

from tallyroll.plans.common_sql import (
    AUDITED,
    CORRECTIONS,
    DECIDED,
    DECISIONS,
    IDENTIFIED,
    RECORDS,
    SAME_NAME_AND_SOURCE,
    classified,
    trim_sql,
    valid,
)

DECISION_SHEET_ROUND_TRIP = f"""
WITH {DECISIONS}
SELECT decision_row, id_1, id_2, {trim_sql("alert_type")} AS alert_type, decision,
       {trim_sql("correct_id")} AS correct_id, {trim_sql("comments")} AS comments
FROM sheet
"""

REMAP_RULES = f"""
WITH {DECISIONS}
SELECT decision, old_id, new_id, count(*) AS sheet_rows,
       count(*) OVER (PARTITION BY decision, old_id) > 1 AS conflict
FROM decisions WHERE new_id IS NOT NULL GROUP BY decision, old_id, new_id
"""

APPLY_DECISIONS = (
    f"WITH {RECORDS}, {DECIDED} SELECT row_ord, old_id, decided_id AS id FROM decided"
)

DECISION_VALIDATION = f"""
WITH {RECORDS}, {DECIDED},
holders AS (
    SELECT 'Mantener_ID1' AS decision, old_id AS id, count(*) AS n FROM decided GROUP BY 2
    UNION ALL SELECT 'Mantener_ID2', kept_id, count(*) FROM decided GROUP BY 2)
SELECT decision_row, CASE
           WHEN d.decision IS NULL THEN 'undecided'
           WHEN d.decision NOT IN ('Mantener_ID1', 'Mantener_ID2') THEN 'no_rule'
           WHEN d.new_id IS NULL THEN 'no_target'
           WHEN r.new_id IS NULL THEN 'conflict'
           WHEN d.old_id = d.new_id THEN 'no_change'
           WHEN n IS NULL THEN 'unused'
           ELSE 'applied' END AS verdict,
       if(verdict = 'applied', n, 0) AS entries
FROM decisions d
LEFT JOIN rules r ON r.decision = d.decision AND r.old_id IS NOT DISTINCT FROM d.old_id
LEFT JOIN holders h ON h.decision = d.decision AND h.id IS NOT DISTINCT FROM d.old_id
"""

RESOLVE_DECISION_CHAINS = f"""
WITH RECURSIVE {DECISIONS},
pointers AS MATERIALIZED (
    SELECT old_id, min(new_id) AS target, count(DISTINCT new_id) AS targets
    FROM decisions WHERE old_id <> new_id GROUP BY old_id),
walks(id, reached, passed) AS (
    SELECT old_id, old_id, []::VARCHAR[] FROM pointers
    UNION ALL
    SELECT id, target, list_append(passed, reached) FROM walks JOIN pointers ON old_id = reached
    WHERE targets = 1 AND NOT list_contains(passed, reached)),
ends AS (FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(passed) DESC) = 1)
SELECT id, CASE WHEN targets IS NULL THEN 'resolved' WHEN targets > 1 THEN 'conflict'
                ELSE 'loop' END AS state,
       if(targets IS NULL, reached, NULL) AS final_id, if(targets IS NULL, len(passed), NULL) AS hops
FROM ends LEFT JOIN pointers ON old_id = reached
"""

APPLY_DECISION_CHAINS = f"""
WITH {RECORDS}
SELECT row_ord, id AS old_id, coalesce(final_id, id) AS id, state
FROM records LEFT JOIN ({RESOLVE_DECISION_CHAINS}) USING (id)
"""

BACKFILL_IDS = f"""
WITH {RECORDS}, {CORRECTIONS}
SELECT row_ord, r.id AS old_id, coalesce(found_id, r.id) AS id
FROM records r LEFT JOIN found_ids f ON {SAME_NAME_AND_SOURCE}
"""

BACKFILL_INVALID_ONLY = f"""
WITH {RECORDS}, {CORRECTIONS}
SELECT row_ord, r.id AS old_id, if({valid("r.id")}, r.id, coalesce(found_id, r.id)) AS id
FROM records r LEFT JOIN found_ids f ON {SAME_NAME_AND_SOURCE}
"""

CORRECTION_OUTCOMES = f"""
WITH {RECORDS}, {CORRECTIONS},
asked AS (
    SELECT name, source, count(DISTINCT new_id) AS targets, min(new_id) AS target
    FROM corrections GROUP BY ALL)
SELECT f.name, f.source, targets, count(row_ord) AS matched,
       CASE WHEN targets = 0 THEN 'unusable' WHEN targets > 1 THEN 'conflict'
            WHEN count(row_ord) = 0 THEN 'unmatched' ELSE 'applied' END AS outcome,
       count(row_ord) FILTER (targets = 1 AND id IS DISTINCT FROM target) AS changed,
       count(row_ord) FILTER (targets = 1 AND id <> target AND {valid("id")}) AS valid_overwritten
FROM asked f LEFT JOIN records r ON {SAME_NAME_AND_SOURCE}
GROUP BY f.name, f.source, targets
"""

FOUND_ID_CHECK = f"""
WITH {IDENTIFIED}, {CORRECTIONS},
numbers AS (
    SELECT name, id, rpad(left(ltrim(id, '0'), 15), length(ltrim(id, '0'))::INT, '0') AS number
    FROM identified WHERE name <> '' AND trim(id, id[1]) <> ''),
originals AS (
    SELECT name, number AS new_id, min(id) AS original FROM numbers GROUP BY ALL HAVING count(DISTINCT id) = 1),
answers AS (
    SELECT name, source, new_id AS returned_id, coalesce(original, new_id) AS id, count(*) AS sheet_rows
    FROM corrections LEFT JOIN originals USING (name, new_id) WHERE new_id IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT a.name, a.source, returned_id, a.id, sheet_rows,
           count(row_ord) FILTER (r.name = nullif(a.name, '')) AS own_entries,
           count(row_ord) FILTER ((r.name = nullif(a.name, '')) IS NOT TRUE) AS other_entries
    FROM answers a LEFT JOIN identified r ON r.id = a.id GROUP BY ALL)
SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+([.,][0-9]+)?E[+][0-9]+') THEN 'rounded'
               WHEN id <> returned_id THEN 'restored'
               WHEN NOT {valid("id")} OR trim(id, id[1]) = '' THEN 'invalid'
               WHEN own_entries > 0 THEN 'confirmed'
               WHEN other_entries > 0 THEN 'other_name' ELSE 'new' END AS verdict
FROM counted
"""

REVIEW_PROGRESS = f"""
WITH {AUDITED}, {classified()}, {DECISIONS}, {CORRECTIONS},
answered AS (SELECT unnest([id_1, id_2]) FROM sheet WHERE decision <> '')
SELECT r.source,
       count(DISTINCT id) FILTER (status = 'En_Revision') AS ids_in_review,
       count(DISTINCT id) FILTER (status = 'En_Revision' AND id IN (FROM answered)) AS ids_decided,
       count(*) FILTER (NOT {valid("id")}) AS invalid_entries,
       count(*) FILTER (NOT {valid("id")} AND {valid("found_id")}) AS entries_identified
FROM records r LEFT JOIN classified USING (id) LEFT JOIN found_ids f ON {SAME_NAME_AND_SOURCE}
GROUP BY r.source HAVING ids_in_review + invalid_entries > 0
"""
