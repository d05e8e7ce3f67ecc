"""Field-level comparisons of record pairs.

Each comparison is symmetric and returns one of a few agreement levels. A field missing from either
record is ``unknown``, so two blanks, or two placeholders such as 00000, never count as a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.identifiers import (
    MIN_ID_LENGTH,
    is_placeholder,
    is_unverifiable,
    plain_id,
)
from tallyroll.functions.text import (
    blank_as_null,
    trim,
    upper,
    within_edit_distance,
    strip_accents,
    words,
)
from tallyroll.operators.joins import join_skewed

UNKNOWN = "unknown"
COMPARISON_FIELDS = ("id", "name", "birth_date", "sex", "town", "phone")


def standardize(records: DataFrame) -> DataFrame:
    """Normalize the ``COMPARISON_FIELDS`` of cleaned records to remove formatting differences."""
    digits = F.regexp_replace(plain_id("id"), r"\A0+", "")
    normalized_id = F.when(F.length(digits) >= MIN_ID_LENGTH, digits).otherwise(
        F.col("id")
    )
    return records.withColumns(
        {
            "id": F.when(
                ~is_unverifiable("id") & ~is_placeholder(plain_id("id")), normalized_id
            ),
            "name": blank_as_null(F.array_join(words(strip_accents("name")), " ")),
            "sex": blank_as_null(upper(trim("sex"))),
            "town": blank_as_null(upper(trim("town"))),
            "phone": F.when(
                ~is_placeholder("phone"), F.regexp_replace("phone", "[^0-9]", "")
            ),
        }
    )


def join_pair_attributes(
    pairs: DataFrame, standardized: DataFrame, key: str
) -> DataFrame:
    """Add the comparison fields as structs ``traits_1`` and ``traits_2``, joined on ``<key>_1`` and ``<key>_2``."""
    attributes = standardized.select(key, F.struct(*COMPARISON_FIELDS))
    joined = pairs
    for side, other_side in ((1, 2), (2, 1)):
        lookup = attributes.toDF(f"{key}_{side}", f"traits_{side}")
        joined = join_skewed(
            joined,
            lookup,
            [f"{key}_{side}"],
            "inner",
            spread_by=f"{key}_{other_side}",
            sample_from=pairs,
        )
    return joined


def compare(pairs: DataFrame) -> DataFrame:
    """Add an agreement-level column for each field in ``COMPARISON_FIELDS``."""
    levels = {}
    for field in COMPARISON_FIELDS:
        first = F.col("traits_1")[field]
        second = F.col("traits_2")[field]
        comparator = {
            "id": _id_level,
            "name": _name_level,
            "birth_date": _date_level,
        }.get(field, _exact_match_level)
        levels[field] = F.when(first.isNull() | second.isNull(), UNKNOWN).otherwise(
            comparator(first, second)
        )
    return pairs.withColumns(levels)


def _exact_match_level(first: Column, second: Column) -> Column:
    return F.when(first == second, "equal").otherwise("different")


def _id_level(first: Column, second: Column) -> Column:
    return (
        F.when(first == second, "equal")
        .when(within_edit_distance(first, second, 2), "near")
        .otherwise("different")
    )


def _date_level(first: Column, second: Column) -> Column:
    is_transposed = F.date_format(first, "yyyy-dd-MM") == second.cast("string")
    is_near = is_transposed | within_edit_distance(
        first.cast("string"), second.cast("string"), 1
    )
    return F.when(first == second, "equal").when(is_near, "near").otherwise("different")


def _name_level(first: Column, second: Column) -> Column:
    """Return the agreement level of two names.

    Surname-only matches (common among relatives) and single-word names (weak evidence) get separate levels.
    """
    words_1 = F.split(first, " ")
    words_2 = F.split(second, " ")
    overlap = F.size(F.array_intersect(words_1, words_2))
    min_words = F.least(F.size(words_1), F.size(words_2))
    same_given_name = within_edit_distance(words_1[0], words_2[0], 1)
    return (
        F.when(
            min_words == 1, F.when(same_given_name, "one_word").otherwise("different")
        )
        .when(F.sort_array(words_1) == F.sort_array(words_2), "equal")
        .when(
            within_edit_distance(first, second, 2)
            | (same_given_name & (overlap == min_words)),
            "near",
        )
        .when((same_given_name & (overlap >= 2)) | (overlap == min_words), "partly")
        .when(~same_given_name & (overlap >= 1), "surname")
        .otherwise("different")
    )
