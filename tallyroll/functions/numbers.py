"""Percentages and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

# Integers with up to this many digits are represented exactly.
_EXACT_DIGITS = {DoubleType(): 15, FloatType(): 7}


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Uses decimal division so that ties are represented exactly and round half to even.
    """
    exact = F.try_divide(
        (part * 100).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return F.bround(exact, decimals).cast("double")


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value to string, formatting numbers in their shortest plain form: 100000, not 1.0E5."""
    if data_type in _EXACT_DIGITS:
        is_exact_integer = (F.abs(value) < 10 ** _EXACT_DIGITS[data_type]) & (
            value == F.rint(value)
        )
        return F.when(is_exact_integer, value.cast("long").cast("string")).when(
            F.abs(value) < float("inf"), _to_shortest_decimal(value, data_type)
        )
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return F.call_function(
            "format_number", value, F.lit("0." + "#" * data_type.scale)
        )
    return value.cast("string")


def _to_shortest_decimal(value: Column, data_type: DataType) -> Column:
    """Return the shortest decimal string that round-trips to ``value``."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda decimals: F.printf(F.format_string("%%.%de", decimals), F.abs(value)),
    )
    exact = F.filter(candidates, lambda text: text.cast(data_type) == F.abs(value))
    expanded = F.transform(F.slice(exact, 1, 1), _expand_scientific_notation)[0]
    return F.concat(F.when(value < 0, "-").otherwise(""), expanded)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
