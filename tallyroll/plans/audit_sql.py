"""DuckDB reference queries for the audit checks."""

from tallyroll.plans.common_sql import (
    AUDITED,
    DECISIONS,
    IDENTIFIED,
    NAME_LISTS,
    PARTICIPANTS,
    RECORDS,
    TYPO_GROUPS,
    single_byte_encoding_sql,
    trim_sql,
    valid,
)


def _roster_matches_sql(roster_table: str) -> str:
    return f"""
{PARTICIPANTS},
delivered AS (SELECT row_ord, {trim_sql("identificacion")} AS id FROM {roster_table}),
{single_byte_encoding_sql("coded", "SELECT id FROM records UNION SELECT id FROM delivered")},
wanted AS MATERIALIZED (FROM delivered JOIN coded ON text = id),
known AS MATERIALIZED (FROM participants JOIN coded ON text = id),
matches AS (
    SELECT row_ord, b.id AS right_id, a.id AS left_id, levenshtein(a.code, b.code) AS distance,
           occurrences AS right_entries
    FROM wanted a, known b WHERE levenshtein(a.code, b.code) <= 2)"""


ID_PROFILE = f"""
WITH {PARTICIPANTS}, {NAME_LISTS}
SELECT p.id, occurrences, names, p.name_count, programs, length(p.id) AS id_length,
       row_number() OVER (ORDER BY occurrences DESC, p.id NULLS LAST) AS position
FROM participants p JOIN name_lists n ON p.id IS NOT DISTINCT FROM n.id
"""

SINGLETON_IDS = f"""
WITH {RECORDS} SELECT id, row_ord FROM records QUALIFY count(*) OVER (PARTITION BY id) = 1
"""

TYPO_ALERTS = f"""
WITH {AUDITED}
SELECT id_1, id_2, coalesce(name, 'NA') AS names, distance, 'Posible_Error_Digitacion' AS alert_type
FROM typos JOIN records ON id = id_1
"""

SHARED_ID_ALERTS = f"""
WITH {RECORDS}, {NAME_LISTS}
SELECT id AS id_1, id AS id_2, names, 0::BIGINT AS distance,
       'IDs_Compartidos_Mismo_Documento' AS alert_type
FROM name_lists WHERE name_count > 1
"""

INVALID_ID_RECORDS = f"WITH {RECORDS} SELECT * FROM records WHERE NOT {valid('id')}"

PROGRAM_ID_QUALITY = f"""
WITH {RECORDS}
SELECT source, count(*) AS entries,
       count(*) FILTER (id IS NULL OR id IN ('', '0', 'NA')) AS missing,
       count(*) FILTER (id NOT IN ('', '0', 'NA') AND length(id) < 5) AS too_short,
       count(*) FILTER (length(id) >= 5 AND NOT {valid("id")}) AS not_digits,
       count(*) FILTER ({valid("id")}) AS valid,
       count(*) FILTER (NOT {valid("id")}) / count(*) AS invalid_share
FROM records GROUP BY source
"""

ID_FORMAT_REPAIR = rf"""
WITH {PARTICIPANTS},
repaired AS (
    SELECT id, regexp_replace(regexp_replace(id, '\.0$', ''), '[^0-9]', '', 'g') AS plain_id,
           occurrences AS entries
    FROM participants WHERE NOT {valid("id")})
SELECT *, (SELECT count(*) FROM records r WHERE r.id = plain_id) AS known_entries
FROM repaired WHERE {valid("plain_id")}
"""

MISSING_ID_SUGGESTIONS = f"""
WITH {IDENTIFIED},
votes AS (
    SELECT r.row_ord, w.id, count(w.id) AS support
    FROM records r LEFT JOIN (FROM identified WHERE name <> '') w USING (name, birth_date)
    WHERE NOT {valid("r.id")} GROUP BY ALL)
SELECT row_ord, first(id ORDER BY support DESC, id) AS suggested_id, max(support) AS support,
       count(id) AS candidates
FROM votes GROUP BY row_ord
"""

NAMESAKE_GROUPS = f"""
WITH {RECORDS}
SELECT name, source, count(DISTINCT id) FILTER ({valid("id")}) AS valid_ids, count(*) AS entries,
       count(*) FILTER (NOT {valid("id")}) AS invalid_entries
FROM records GROUP BY name, source HAVING valid_ids >= 2
"""

SHARED_ID_TRIAGE = rf"""
WITH {IDENTIFIED},
named AS (
    SELECT id, name, coalesce(array_to_string(list_sort(regexp_extract_all(
        strip_accents(name), '[^\t-\r\x{{85}}\pZ]+')), ' '), '') AS folded
    FROM identified WHERE name <> ''),
{single_byte_encoding_sql("coded", "SELECT folded FROM named")},
spellings AS (
    SELECT id, folded, code, count(DISTINCT name) AS names,
           first(folded) OVER by_use AS main_name, first(code) OVER by_use AS main_code
    FROM named JOIN coded ON text = folded GROUP BY id, folded, code
    WINDOW by_use AS (PARTITION BY id ORDER BY count(*) DESC, folded))
SELECT id, sum(names)::BIGINT AS name_count, main_name,
       count(*) FILTER (levenshtein(code, main_code) > 2) AS far_names,
       if(far_names = 0, 'spelling', 'check_people') AS verdict
FROM spellings GROUP BY id, main_name HAVING name_count > 1
"""

TYPO_KINDS = f"""
WITH {AUDITED}
SELECT source, CASE
           WHEN distance = 1 AND length(id_1) = length(id_2) THEN 'wrong_character'
           WHEN distance = 1 AND length(id_1) > length(id_2) THEN 'extra_character'
           WHEN distance = 1 THEN 'missing_character'
           WHEN id_2 IN [left(id_1, i - 1) || id_1[i + 1] || id_1[i] || id_1[i + 2:]
                         FOR i IN range(1, length(id_1))] THEN 'swap'
           ELSE 'two_edits' END AS kind,
       count(*) AS alerts, count(DISTINCT id_1) AS suspect_ids
FROM typos JOIN records ON id = id_1 GROUP BY 1, 2
"""

TYPO_BEST_MATCH = f"""
WITH {AUDITED},
judged AS (
    SELECT id_1, id_2, distance, occurrences,
           EXISTS (FROM records o WHERE o.id = id_2 AND o.name = r.name AND o.name <> '') AS same_name
    FROM typos JOIN records r ON r.id = id_1 JOIN participants p ON p.id = id_2)
SELECT id_1, id_2, distance, same_name, count(*) OVER (PARTITION BY id_1) AS candidates
FROM judged
QUALIFY row_number() OVER (
    PARTITION BY id_1 ORDER BY same_name DESC, distance, occurrences DESC, id_2) = 1
"""

TYPO_CLUSTERS = f"""
WITH RECURSIVE {AUDITED}, {TYPO_GROUPS}
SELECT r.id, own.occurrences, first(other ORDER BY p.occurrences DESC, other) AS cluster_id,
       count(*) AS cluster_size
FROM reachable r JOIN participants own ON own.id = r.id JOIN participants p ON p.id = other
GROUP BY 1, 2
"""

REVIEW_PRIORITY = f"""
WITH {AUDITED}, {DECISIONS},
settled AS (
    SELECT id_1, id_2 FROM sheet WHERE decision <> ''
    UNION SELECT id_2, id_1 FROM sheet WHERE decision <> '')
SELECT source,
       row_number() OVER (
           PARTITION BY source ORDER BY distance, occurrences DESC, id_1, id_2)::INT AS position,
       id_1, id_2, distance, occurrences AS target_entries
FROM typos ANTI JOIN settled USING (id_1, id_2)
JOIN records r ON r.id = id_1 JOIN participants p ON p.id = id_2
QUALIFY position <= 20
"""

EDIT_DISTANCE_JOIN = (
    f"WITH {_roster_matches_sql('school_roster')} SELECT * FROM matches"
)

ROSTER_SCREENING = f"""
WITH {_roster_matches_sql("canteen_roster")},
closest AS (
    FROM matches WHERE {valid("left_id")} AND {valid("right_id")}
    QUALIFY row_number() OVER (
        PARTITION BY row_ord ORDER BY distance, right_entries DESC, right_id) = 1)
SELECT row_ord, id, CASE WHEN NOT {valid("id")} THEN 'invalid' WHEN distance = 0 THEN 'known'
                         WHEN distance > 0 THEN 'near' ELSE 'new' END AS verdict,
       right_id AS matched_id, distance
FROM delivered LEFT JOIN closest USING (row_ord)
"""
