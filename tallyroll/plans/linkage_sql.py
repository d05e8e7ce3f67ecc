"""DuckDB reference queries for the rule-based record linkage jobs."""

from tallyroll.plans.common_sql import (
    IDENTIFIED,
    RECORDS,
    single_byte_encoding_sql,
    trim_sql,
    valid,
)


def _most_frequent_value_sql(expr: str) -> str:
    return f"""
    SELECT id, first(value ORDER BY votes DESC, seen) AS value
    FROM (SELECT id, {expr} AS value, count(*) AS votes, min([source_ord, row_ord]) AS seen
          FROM identified GROUP BY ALL)
    WHERE value IS NOT NULL GROUP BY id"""


GOLDEN_RECORD = f"""
WITH {IDENTIFIED},
chosen_names AS ({_most_frequent_value_sql("nullif(name, '')")}),
chosen_dates AS ({_most_frequent_value_sql("birth_date")})
SELECT id, n.value AS name, d.value AS birth_date,
       last({trim_sql("phone")} ORDER BY received_at, row_ord)
           FILTER ({trim_sql("phone")} <> '') AS phone,
       count(*) AS occurrences
FROM identified LEFT JOIN chosen_names n USING (id) LEFT JOIN chosen_dates d USING (id)
GROUP BY 1, 2, 3
"""

NEAR_NAME_DUPLICATES = f"""
WITH {IDENTIFIED}, {single_byte_encoding_sql("coded", "SELECT name FROM identified")},
people AS (SELECT DISTINCT id, birth_date, code FROM identified JOIN coded ON text = nullif(name, ''))
SELECT a.id AS id_1, b.id AS id_2, min(levenshtein(a.code, b.code)) AS name_distance,
       levenshtein(a.id, b.id) AS id_distance
FROM people a JOIN people b ON a.birth_date = b.birth_date AND a.id < b.id
WHERE levenshtein(a.code, b.code) <= 2 GROUP BY a.id, b.id
"""

PERSON_CLUSTERS = f"""
WITH RECURSIVE {RECORDS},
traits AS (
    SELECT row_ord, if({valid("id")}, id, NULL) AS id, nullif(name, '') AS name, birth_date
    FROM records),
links AS MATERIALIZED (
    FROM (SELECT a.row_ord AS one, b.row_ord AS two FROM traits a JOIN traits b USING (id, name)
          UNION SELECT a.row_ord, b.row_ord FROM traits a JOIN traits b USING (id, birth_date)
          UNION SELECT a.row_ord, b.row_ord FROM traits a JOIN traits b USING (name, birth_date))),
reachable(row_ord, other) AS (
    SELECT row_ord, row_ord FROM traits
    UNION SELECT row_ord, two FROM reachable JOIN links ON other = one)
SELECT row_ord, min(other) AS person_key, count(*) AS person_entries FROM reachable GROUP BY row_ord
"""

# Returns every similar pair; the approximate job may miss a few.
EXACT_SIMILAR_NAMES = f"""
WITH {RECORDS},
distinct_names AS (SELECT name, dense_rank() OVER (ORDER BY name) AS n FROM records GROUP BY name),
grams AS MATERIALIZED (
    SELECT DISTINCT n, unnest([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS gram
    FROM distinct_names),
sizes AS (SELECT n, name, count(*) AS size FROM grams JOIN distinct_names USING (n) GROUP BY ALL),
common AS (
    SELECT a.n AS n_1, b.n AS n_2, count(*) AS shared
    FROM grams a JOIN grams b ON a.gram = b.gram AND a.n < b.n GROUP BY ALL)
SELECT a.name AS name_1, b.name AS name_2, shared / (a.size + b.size - shared) AS similarity
FROM common JOIN sizes a ON a.n = n_1 JOIN sizes b ON b.n = n_2 WHERE similarity >= 0.8
"""
