"""DuckDB reference queries for the review cycle jobs."""

from tallyroll.plans.common_sql import (
    AUDITED,
    CORRECTED,
    NAME_LISTS,
    RECORDS,
    classified,
    participants_sql,
)

_SUMMARY_METRICS = """
SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total Únicos', 'Múltiples Programas', 'Un Solo Programa',
               'Confirmados', 'En Revisión', 'Pendientes']) AS metric,
       unnest([count(*), count(*) FILTER (program_count > 1), count(*) FILTER (program_count = 1),
               count(*) FILTER (status = 'Confirmado'), count(*) FILTER (status = 'En_Revision'),
               count(*) FILTER (status = 'Pendiente_Verificacion')]) AS n
FROM classified
"""

_RECOUNTED = f"""
{AUDITED}, {CORRECTED}, {participants_sql("corrected", "recounted")}, {classified("recounted")}"""

AUDIT_ROSTERS = f"""
WITH {AUDITED}, {NAME_LISTS}
SELECT *, NULL::VARCHAR AS decision, NULL::VARCHAR AS correct_id, NULL::VARCHAR AS comments
FROM (
    SELECT id_1, id_2, names, distance, 'Posible_Error_Digitacion' AS alert_type
    FROM typos JOIN name_lists ON id = id_1
    UNION ALL
    SELECT id, id, names, 0, 'IDs_Compartidos_Mismo_Documento' FROM name_lists WHERE name_count > 1)
"""

CORRECT_RECORDS = (
    f"WITH {RECORDS}, {CORRECTED} SELECT row_ord, source, name, id FROM corrected"
)

ID_CHANGE_LOG = f"""
WITH {RECORDS}, {CORRECTED}
FROM (SELECT row_ord, 1 AS pass_no, old_id, kept_id AS new_id FROM corrected
      UNION ALL SELECT row_ord, 2, kept_id, decided_id FROM corrected
      UNION ALL SELECT row_ord, 3, decided_id, id FROM corrected)
WHERE old_id IS DISTINCT FROM new_id
"""

REPORT_PARTICIPANTS = f"WITH {AUDITED}, {classified()} SELECT * FROM classified"

EXECUTIVE_SUMMARY = f"WITH {AUDITED}, {classified()} {_SUMMARY_METRICS}"

CORRECTED_SUMMARY = f"WITH {_RECOUNTED} {_SUMMARY_METRICS}"

RESUME_REVIEW_CYCLE = f"""
WITH {_RECOUNTED} SELECT id, primary_name, occurrences, program_count, status FROM classified
"""
