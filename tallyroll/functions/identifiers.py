"""Validation and classification of ID numbers. Predicates return true or false, never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.text import common_prefix_length
from tallyroll.vocabulary import MISSING_ID_PLACEHOLDERS

MIN_ID_LENGTH = 5
ID_CLASSES = ("missing", "too_short", "not_digits", "valid")


def is_valid_id(identifier: Column | str, min_length: int = MIN_ID_LENGTH) -> Column:
    """Check whether an ID contains only ASCII digits and has at least ``min_length`` of them."""
    return F.coalesce(
        F.rlike(identifier, F.lit(rf"\A[0-9]{{{min_length},}}\z")), F.lit(False)
    )


def is_unverifiable(identifier: Column | str) -> Column:
    """Check whether an ID is null or too short to identify a person. Letters, as in passports, are allowed."""
    return F.coalesce(F.length(identifier) < MIN_ID_LENGTH, F.lit(True))


def is_placeholder(value: Column | str) -> Column:
    """Check whether a value is a placeholder: it has no digits, or all its digits are the same."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.coalesce(F.replace(digits, F.left(digits, F.lit(1))) == "", F.lit(True))


def id_class(identifier: Column) -> Column:
    """Return the first class in ``ID_CLASSES`` that matches the ID."""
    return (
        F.when(
            identifier.isNull() | identifier.isin(*MISSING_ID_PLACEHOLDERS), "missing"
        )
        .when(is_unverifiable(identifier), "too_short")
        .when(~is_valid_id(identifier), "not_digits")
        .otherwise("valid")
    )


def plain_id(identifier: Column | str) -> Column:
    """Extract the digits of an ID, dropping the trailing ``.0`` that spreadsheets add to numbers."""
    return F.regexp_replace(identifier, r"\.0\z|[^0-9]", "")


def slip_kind(typed: Column, meant: Column, distance: Column) -> Column:
    """Classify the typo that turned ``meant`` into ``typed``, given an edit distance of one or two."""
    start = common_prefix_length(typed, meant) + 1
    transposed = F.overlay(typed, F.reverse(F.substring(typed, start, 2)), start)
    return (
        F.when(distance > 1, F.when(transposed == meant, "swap").otherwise("two_edits"))
        .when(F.length(typed) == F.length(meant), "wrong_character")
        .when(F.length(typed) > F.length(meant), "extra_character")
        .otherwise("missing_character")
    )
