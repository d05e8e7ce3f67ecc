import random
import struct
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.functions import identifiers, text
from tallyroll.functions.numbers import as_text, percent
from tests.support import rows


@pytest.fixture
def evaluate(spark):
    """Apply a column function to lists of values, one list per argument."""

    def apply(function, *arguments):
        table = pa.table(
            {f"argument_{index}": values for index, values in enumerate(arguments)}
        )
        df = spark.createDataFrame(table)
        return [
            value for (value,) in rows(df.select(function(*map(F.col, df.columns))))
        ]

    return apply


def test_clean_name_only_trims_unicode_whitespace_and_uppercases(evaluate):
    cases = {
        "\t\xa0juan  pérez\u3000\n": "JUAN  PÉREZ",
        "\u200bstraße\x85": "\u200bSTRASSE",
        "rene\u0301\x1f": "RENE\u0301\x1f",
        " \u2003\r": "",
        None: None,
    }
    cleaned = evaluate(text.clean_name, list(cases))
    assert cleaned == list(cases.values())
    assert evaluate(text.clean_name, cleaned) == cleaned


def test_fold_name_normalizes_accents_whitespace_and_word_order(evaluate):
    names = ["PÉREZ\xa0 ÑANDÚ", "NANDU\u0301 PEREZ", "\u0301", "Ø 한", None]
    assert evaluate(text.fold_name, names) == [
        "NANDU PEREZ",
        "NANDU PEREZ",
        "",
        "Ø \u1112\u1161\u11ab",
        None,
    ]


def test_trigrams_use_unicode_code_points(evaluate):
    assert evaluate(text.trigrams, ["AAAA", "AB", "😀A\n😀B"]) == [
        ["AAA"],
        [],
        ["😀A\n", "A\n😀", "\n😀B"],
    ]


def test_classifies_ids_by_validity(evaluate):
    cases = {
        None: "missing",
        "": "missing",
        "NA": "missing",
        "na": "too_short",
        "1234": "too_short",
        "AB98765": "not_digits",
        "１２３４５": "not_digits",
        "12345\n": "not_digits",
        "12345": "valid",
        "00000": "valid",
    }
    assert evaluate(identifiers.id_class, list(cases)) == list(cases.values())


def test_plain_id_strips_one_trailing_decimal_zero_and_non_digits(evaluate):
    ids = ["012.345.0", "12345.0.0", "doc. 1-2", "1.05"]
    assert evaluate(identifiers.plain_id, ids) == ["012345", "123450", "12", "105"]


def test_classifies_typos_by_edit_type(evaluate):
    cases = [
        ("12345", "12346", 1, "wrong_character"),
        ("123455", "12345", 1, "extra_character"),
        ("", "0", 1, "missing_character"),
        ("21345", "12345", 2, "swap"),
        ("12🎉ñ", "12ñ🎉", 2, "swap"),
        ("32145", "12345", 2, "two_edits"),
        ("", "NA", 2, "two_edits"),
    ]
    *arguments, expected = map(list, zip(*cases))
    assert evaluate(identifiers.slip_kind, *arguments) == expected


@pytest.mark.parametrize("decimals", [1, 2])
def test_percent_rounds_half_to_even(evaluate, decimals):
    cases = [
        (part, total) for total in (16, 2000, 20000, 3 * 10**12) for part in range(17)
    ]
    expected = [
        float(round(Fraction(100 * part, total), decimals)) for part, total in cases
    ]
    parts, totals = map(list, zip(*cases, (0, 0)))
    assert evaluate(lambda *cols: percent(*cols, decimals), parts, totals) == [
        *expected,
        None,
    ]


def test_as_text_formats_doubles_in_shortest_positional_notation(spark):
    rng = random.Random(3)
    numbers = [
        1e5,
        7.5,
        -3.0,
        1e15,
        2e23,
        1e-7,
        0.1 + 0.2,
        2.0**63,
        123456789012.5,
        5e-324,
    ]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(200)]
    df = spark.createDataFrame(pa.table({"x": [*numbers, float("-inf"), float("nan")]}))
    for number, formatted in rows(
        df.select("x", as_text(df.x, df.schema["x"].dataType))
    ):
        assert formatted == (
            np.format_float_positional(number, trim="-")
            if np.isfinite(number)
            else None
        )


def test_as_text_formats_floats_and_decimals_in_positional_notation(spark):
    table = pa.table(
        {
            "single": pa.array([0.1, 1e10, None], pa.float32()),
            "exact": pa.array(
                [Decimal(100), Decimal("0.00000001"), None], pa.decimal128(20, 9)
            ),
        }
    )
    df = spark.createDataFrame(table)
    formatted_df = df.select(
        *(as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema)
    )
    assert rows(formatted_df) == [
        ("0.1", "100"),
        ("10000000000", "0.00000001"),
        (None, None),
    ]
