"""DuckDB reference queries for the ingestion jobs."""

from tallyroll.plans.common_sql import RECORDS, records_sql, valid


def _number_to_string_sql(column: str) -> str:
    return f"""CASE WHEN NOT isfinite({column}) THEN NULL
                    WHEN {column} = floor({column}) THEN {column}::HUGEINT::VARCHAR
                    ELSE {column}::VARCHAR END"""


CONSOLIDATE_ROSTERS = f"""
WITH stacked AS (
    SELECT 1::BIGINT AS source_ord, row_ord, 'Base 1' AS source, nombre AS name,
           identificacion AS id, {_number_to_string_sql("edad")} AS edad, sede,
           NULL::TIMESTAMP AS fecha, NULL::BOOLEAN AS asistio
    FROM school_roster
    UNION ALL
    SELECT 2, row_ord, 'Base 2', nombre, {_number_to_string_sql("identificacion")}, edad, NULL, fecha, NULL
    FROM clinic_roster
    UNION ALL
    SELECT 3, row_ord, 'Base 3', nombre, identificacion, NULL, sede, NULL, asistio
    FROM canteen_roster),
{records_sql("stacked")}
SELECT * FROM records
"""

NORMALIZE_RECORDS = f"WITH {RECORDS} SELECT row_ord, source, name, id FROM records"

DEDUPE_ROSTER = f"""
WITH {RECORDS}
SELECT row_ord, source, name, id, count(*) OVER (PARTITION BY source, id) AS entries
FROM records WHERE {valid("id")}
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY source_ord, row_ord) = 1
UNION ALL
SELECT row_ord, source, name, id, 1 FROM records WHERE NOT {valid("id")}
"""

SOURCE_CHECK = """
SELECT file_name, source, count(file_id) AS files,
       CASE files WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'several' END AS state,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes,
       last(file_id ORDER BY modified_at, file_id) AS latest_file_id
FROM programs LEFT JOIN roster_workbooks USING (file_name)
GROUP BY file_name, source
"""
