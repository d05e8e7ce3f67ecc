"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries use naive algorithms, comparing all pairs where a job uses signatures, and share no logic
with the jobs. They are intended for small tables only.
"""


def trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"


def valid(column: str) -> str:
    return f"coalesce(regexp_full_match({column}, '[0-9]{{5,}}'), false)"


def single_byte_encoding_sql(name: str, query: str) -> str:
    """Build CTEs that map each distinct ``text`` from ``query`` to a ``code`` of one byte per character.

    DuckDB's ``levenshtein`` counts bytes, so comparing codes gives the edit distance in characters.
    """
    return f"""
{name}_texts AS (SELECT DISTINCT text FROM ({query}) t(text) WHERE text IS NOT NULL),
{name}_letters AS (
    SELECT letter, chr(row_number() OVER (ORDER BY letter)::INT) AS byte
    FROM (SELECT DISTINCT unnest(regexp_extract_all(text, '(?s).')) AS letter FROM {name}_texts)),
{name} AS MATERIALIZED (
    SELECT text, translate(
        text,
        (SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') FROM {name}_letters),
        (SELECT coalesce(string_agg(byte, '' ORDER BY letter), '') FROM {name}_letters)) AS code
    FROM {name}_texts)"""


def participants_sql(records_table: str, name: str = "participants") -> str:
    return f"""
{name}_programs AS (
    SELECT id, string_agg(source, ', ' ORDER BY seen) AS programs
    FROM (SELECT id, source, min([source_ord, row_ord]) AS seen FROM {records_table} GROUP BY ALL)
    GROUP BY id),
{name} AS MATERIALIZED (
    SELECT r.id, first(name ORDER BY source_ord, row_ord) AS primary_name, count(*) AS occurrences,
           programs, count(DISTINCT source) AS program_count, count(DISTINCT [name]) AS name_count
    FROM {records_table} r JOIN {name}_programs p ON r.id IS NOT DISTINCT FROM p.id
    GROUP BY r.id, programs)"""


def typos_sql(records_table: str, name: str = "typos") -> str:
    return f"""
{single_byte_encoding_sql(f"{name}_ids", f"SELECT id FROM {records_table}")},
{name}_suspects AS MATERIALIZED (
    SELECT * FROM {name}_ids
    WHERE text IN (SELECT id FROM {records_table} GROUP BY id HAVING count(*) = 1)),
{name} AS MATERIALIZED (
    SELECT a.text AS id_1, b.text AS id_2, levenshtein(a.code, b.code) AS distance
    FROM {name}_suspects a, {name}_ids b WHERE levenshtein(a.code, b.code) IN (1, 2))"""


def classified(
    participants_table: str = "participants",
    audited_table: str = "participants",
    typos_table: str = "typos",
    name: str = "classified",
) -> str:
    """Build a CTE that adds each participant's status, based on audited name counts and typo alerts."""
    return f"""
{name} AS (
    SELECT *, CASE
        WHEN id IS NULL OR length(id) < 5 THEN 'Pendiente_Verificacion'
        WHEN id IN (SELECT id FROM {audited_table} WHERE name_count > 1) THEN 'En_Revision'
        WHEN id IN (SELECT id_1 FROM {typos_table}) THEN 'En_Revision'
        ELSE 'Confirmado' END AS status
    FROM {participants_table})"""


def records_sql(rosters_table: str, name: str = "records") -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT * REPLACE (upper({trim_sql("name")}) AS name, {trim_sql("id")} AS id) FROM {rosters_table})"""


RECORDS = records_sql("roster_rows")
IDENTIFIED = f"{RECORDS}, identified AS (SELECT * FROM records WHERE {valid('id')})"
PARTICIPANTS = f"{RECORDS}, {participants_sql('records')}"
AUDITED = f"{PARTICIPANTS}, {typos_sql('records')}"

NAME_LISTS = """
name_lists AS (
    SELECT id, string_agg(coalesce(name, 'NA'), ' | ' ORDER BY seen) AS names, count(*) AS name_count
    FROM (SELECT id, name, min([source_ord, row_ord]) AS seen FROM records GROUP BY ALL)
    GROUP BY id)"""

TYPO_GROUPS = f"""
valid_typos AS (SELECT id_1, id_2 FROM typos WHERE {valid("id_1")} AND {valid("id_2")}),
links AS MATERIALIZED (SELECT id_1, id_2 FROM valid_typos UNION ALL SELECT id_2, id_1 FROM valid_typos),
reachable(id, other) AS (
    SELECT id_1, id_1 FROM links
    UNION SELECT id, id_2 FROM reachable JOIN links ON other = id_1)"""

DECISIONS = f"""
sheet AS (
    SELECT * REPLACE ({trim_sql("id_1")} AS id_1, {trim_sql("id_2")} AS id_2,
                      {trim_sql("decision")} AS decision)
    FROM alert_decisions),
decisions AS (
    SELECT *, CASE decision WHEN 'Mantener_ID1' THEN id_2 WHEN 'Mantener_ID2' THEN id_1 END AS old_id,
              CASE decision WHEN 'Mantener_ID1' THEN id_1 WHEN 'Mantener_ID2' THEN id_2 END AS new_id
    FROM sheet),
rules AS (
    SELECT decision, old_id, min(new_id) AS new_id FROM decisions
    GROUP BY ALL HAVING count(DISTINCT decisions.new_id) = 1)"""

DECIDED = f"""
{DECISIONS},
kept AS (
    SELECT r.*, r.id AS old_id, coalesce(new_id, r.id) AS kept_id
    FROM records r LEFT JOIN (FROM rules WHERE decision = 'Mantener_ID1') d
        ON r.id IS NOT DISTINCT FROM d.old_id),
decided AS (
    SELECT r.*, coalesce(new_id, kept_id) AS decided_id
    FROM kept r LEFT JOIN (FROM rules WHERE decision = 'Mantener_ID2') d
        ON kept_id IS NOT DISTINCT FROM d.old_id)"""

CORRECTIONS = f"""
corrections AS (
    SELECT {trim_sql("name")} AS name, {trim_sql("source")} AS source, submitted_at,
           nullif(nullif({trim_sql("id")}, ''), 'NA') AS new_id
    FROM id_corrections),
found_ids AS (
    SELECT name, source, min(new_id) AS found_id FROM corrections
    GROUP BY ALL HAVING count(DISTINCT new_id) = 1)"""

SAME_NAME_AND_SOURCE = (
    "r.name IS NOT DISTINCT FROM f.name AND r.source IS NOT DISTINCT FROM f.source"
)

CORRECTED = f"""
{DECIDED}, {CORRECTIONS},
corrected AS MATERIALIZED (
    SELECT r.* REPLACE (coalesce(found_id, decided_id) AS id)
    FROM decided r LEFT JOIN found_ids f ON {SAME_NAME_AND_SOURCE})"""

EDITED = f"""
last_edits AS (
    SELECT * FROM roster_edits
    QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY edited_at DESC, edit_id DESC) = 1),
edited_rows AS (
    SELECT row_ord, source, source_ord, name, id, birth_date
    FROM roster_rows ANTI JOIN last_edits USING (row_ord)
    UNION ALL
    SELECT row_ord, e.source, e.source_ord, e.name, e.id, birth_date
    FROM last_edits e LEFT JOIN roster_rows USING (row_ord) WHERE NOT is_deleted),
{records_sql("edited_rows", "edited")}"""
