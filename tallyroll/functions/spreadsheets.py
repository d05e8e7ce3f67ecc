"""Model how CSV values change when a spreadsheet opens and saves the file with default settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.text import upper

# Maximum cell length, in UTF-16 code units.
CELL_LIMIT = 32_767

# Numbers with at least this many digits are saved as displayed, with six significant digits.
SCIENTIFIC_NOTATION_MIN_DIGITS = 12
_DISPLAY_PRECISION = 6

# Digits beyond this precision are stored as zeros, regardless of display format.
_STORED_PRECISION = 15

# Longer digit strings exceed a spreadsheet's numeric range.
_MAX_DIGITS = 308


def without_leading_zeros(cell: Column) -> Column:
    """Strip leading zeros from all-digit cells. Other values are unchanged."""
    return F.regexp_replace(cell, r"\A0+(?=[0-9]+\z)", "")


def as_number(cell: Column) -> Column:
    """Convert all-digit cells to the number a workbook would store. Other values are unchanged."""
    number = without_leading_zeros(cell)
    truncated = F.rpad(F.left(number, F.lit(_STORED_PRECISION)), F.length(number), "0")
    return F.when(
        number.rlike(rf"\A[0-9]{{{_STORED_PRECISION + 1},}}\z"), truncated
    ).otherwise(number)


def round_long_number(cell: Column) -> Column:
    """Format long numbers in scientific notation, such as ``8.27814E+11``, rounding half up.

    Only all-digit cells with at least ``SCIENTIFIC_NOTATION_MIN_DIGITS`` digits are changed.
    """
    # Only the leading digits are cast, so the cell may exceed the range of any numeric type.
    significand = F.floor(
        (F.left(cell, F.lit(_DISPLAY_PRECISION + 1)).try_cast("int") + 5) / 10
    )
    digits = F.format_string(f"%0{_DISPLAY_PRECISION}d", significand)
    exponent = F.length(cell) - 1 + F.length(digits) - _DISPLAY_PRECISION
    formatted = F.format_string(
        "%s.%sE+%d",
        digits.substr(1, 1),
        digits.substr(2, _DISPLAY_PRECISION - 1),
        exponent,
    )
    return F.when(
        cell.rlike(rf"\A[0-9]{{{SCIENTIFIC_NOTATION_MIN_DIGITS},}}\z"), formatted
    ).otherwise(cell)


def as_saved(cell: Column) -> Column:
    return round_long_number(without_leading_zeros(cell))


def is_rounded(cell: Column) -> Column:
    """Check whether a cell is in scientific notation. Up to a million distinct IDs can round to the same value."""
    return cell.rlike(r"\A[0-9]+([.,][0-9]+)?E\+[0-9]+\z")


def is_different_number(cell: Column, returned: Column) -> Column:
    """Check whether ``returned`` differs from an all-digit ``cell`` by more than format or column width explains.

    Leading zeros are ignored, and a number may be off by one in its last displayed or stored digit.
    Returns false if either value is null or non-numeric, since such cells can turn into dates, errors and more.
    """
    number = without_leading_zeros(cell)
    digits_pattern = r"\A[0-9]+\z"
    precision = F.length(F.regexp_replace(returned, r"[.,]|E.*", ""))
    value = F.translate(returned, ",", ".").try_cast("double")
    tolerance = F.pow(
        F.lit(10.0), F.length(number) - F.least(precision, F.lit(_STORED_PRECISION - 1))
    )
    exceeds_tolerance = (F.length(number) <= _MAX_DIGITS) & (
        F.abs(number.try_cast("double") - value) > tolerance
    )
    is_different = (
        F.when(is_rounded(returned), exceeds_tolerance)
        .when(~returned.rlike(digits_pattern), False)
        .when(
            F.length(number) <= _STORED_PRECISION,
            number != without_leading_zeros(returned),
        )
        .otherwise(exceeds_tolerance | (precision < _STORED_PRECISION))
    )
    return F.coalesce(cell.rlike(digits_pattern) & is_different, F.lit(False))


def is_round_trip_variant(name: Column, returned: Column) -> Column:
    """Check whether a spreadsheet round trip could turn an uppercase ``name`` into ``returned``, ignoring case.

    A code page mismatch replaces each non-ASCII character with a single character, such as a question mark or its
    base letter, or with several non-ASCII characters. A name that starts like a formula becomes an error value.
    """

    def mask_non_ascii(text: Column) -> Column:
        return upper(F.regexp_replace(text, r"[^\x00-\x3E\x40-\x7F]++", "?"))

    matches_pattern = F.like(
        upper(returned), F.regexp_replace(name, r"[^\x00-\x7F]|[%\\]", "_")
    )
    is_formula_error = name.rlike(r"\A[=+@-]") & returned.startswith("#")
    return (
        (name == returned)
        | (mask_non_ascii(name) == mask_non_ascii(returned))
        | matches_pattern
        | is_formula_error
    )


def truncate_list_to_cell(text: Column, separator: str, suffix: str) -> Column:
    """Truncate a delimited list that exceeds the cell limit to its first items, followed by ``suffix``.

    An oversized value would otherwise overflow into other rows.
    """
    # A code point takes at most two UTF-16 code units.
    prefix = F.left(text, F.lit(CELL_LIMIT // 2 - len(separator + suffix)))
    partial_item = F.substring_index(prefix, separator, -1)
    truncated = F.concat(
        F.left(prefix, F.length(prefix) - F.length(partial_item)), F.lit(suffix)
    )
    code_units = F.length(F.encode(F.left(text, F.lit(CELL_LIMIT + 1)), "UTF-16BE")) / 2
    return F.when(code_units > CELL_LIMIT, truncated).otherwise(text)
