"""DuckDB reference query for the alert model's training labels."""

from tallyroll.plans.common_sql import AUDITED, DECISIONS

LABELLED_ALERTS = f"""
WITH {AUDITED}, {DECISIONS},
findings AS (
    SELECT id_1, id_2, decision <> 'Personas_Distintas' AS merged FROM sheet
    WHERE decision IN ('Mantener_ID1', 'Mantener_ID2', 'Personas_Distintas')),
either_order AS (FROM findings UNION SELECT id_2, id_1, merged FROM findings)
SELECT id_1, id_2, if(count(merged) = 1, max(merged), NULL) AS label
FROM typos LEFT JOIN either_order USING (id_1, id_2) GROUP BY id_1, id_2
"""
