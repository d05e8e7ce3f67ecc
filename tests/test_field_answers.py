"""Test recovery of field answers corrupted by a spreadsheet. All names, IDs and corruption are synthetic."""

import csv

import pytest
from pyspark.sql import functions as F

from tallyroll import cli, stages
from tallyroll.functions.spreadsheets import as_number, is_round_trip_variant
from tallyroll.operators.field_answers import (
    validate_returned_ids,
    reconcile_corrections,
)
from tallyroll.plans import cycle
from tests.support import (
    to_multiset,
    create_table_df,
    roster_rows,
    rows,
    read_sheet_records,
    write_tables,
)

LONG_ID = "123456789012345678"


def test_as_number_strips_leading_zeros_and_keeps_15_significant_digits(spark):
    cases = [
        ("00123", "123"),
        ("000", "0"),
        (f"0{LONG_ID}", "123456789012345000"),
        (LONG_ID[:15], LONG_ID[:15]),
    ]
    cases += [(value, value) for value in (None, "", "0A", f"{LONG_ID}X")]
    assert (
        rows(
            spark.createDataFrame(cases, ["cell", "held"]),
            "cell",
            as_number(F.col("cell")),
        )
        == cases
    )


def test_round_trip_variant_matches_only_same_name_across_encodings(spark):
    names = ["ÍÑIGO MUÑOZ", "ŁUCJA", "王 小明", "100% \\ANÁ_"]
    encodings = ["utf-8", "cp1252", "cp850", "mac_roman", "ascii"]
    matches = [
        (name, name.encode(write_encoding, "replace").decode(read_encoding, "replace"))
        for name in names
        for write_encoding in encodings
        for read_encoding in encodings[:2]
    ]
    matches += [("JOSÉ", "Jose"), ("ANA", "ana"), ("-ANA", "#¿NOMBRE?")]
    non_matches = [
        ("ANA", "EVA"),
        ("JOSÉ", "JOSEFA"),
        ("A%", "ANA"),
        ("ANA", "#NAME?"),
        ("É", ""),
        ("A", None),
        (None, "A"),
    ]
    pairs_df = spark.createDataFrame(matches + non_matches, ["name", "returned"])
    assert (
        rows(pairs_df.filter(is_round_trip_variant(F.col("name"), F.col("returned"))))
        == matches
    )


def test_restores_id_digits_only_for_unambiguous_name_match(spark, no_broadcast):
    entries = [
        ("ANA", "0123456"),
        ("ANA", "0123456"),
        ("EVA", LONG_ID),
        ("IVO", "00012"),
        ("TEO", "00000"),
    ]
    entries += [
        ("LUZ", "055512"),
        ("LUZ", "55512"),
        ("NOA", "077712"),
        ("NOA", "0077712"),
        (None, "088812"),
    ]
    expected = [
        ("ANA", "123456", "0123456", 2, 0, "restored"),
        ("EVA", "123456789012345000", LONG_ID, 1, 0, "restored"),
        ("IVO", "12", "00012", 1, 0, "restored"),
        ("EVA", "1.23457E+17", "1.23457E+17", 0, 0, "rounded"),
        ("TEO", "0", "0", 0, 0, "invalid"),
        ("LUZ", "55512", "55512", 1, 0, "confirmed"),
        ("PAZ", "0123456", "0123456", 0, 2, "other_name"),
        (None, "088812", "088812", 0, 1, "other_name"),
        ("NOA", "77712", "77712", 0, 0, "new"),
        ("PAZ", "123456", "123456", 0, 0, "new"),
        (None, "88812", "88812", 0, 0, "new"),
    ]
    records_df = create_table_df(
        spark, "roster_rows", roster_rows(*((1, *entry) for entry in entries))
    )
    sheet_df = spark.createDataFrame(
        [row[:2] for row in expected] * 2 + [("ANA", "NA")], ["name", "id"]
    )
    assert to_multiset(
        rows(validate_returned_ids(sheet_df, records_df))
    ) == to_multiset((*row[:3], 2, *row[3:]) for row in expected)


@pytest.mark.parametrize(
    ("dropped", "first_name"), [([], "JOSÉ"), (["row_ord"], "JOS?")]
)
def test_restores_name_only_when_row_number_matches(
    spark, no_broadcast, dropped, first_name
):
    records_df = create_table_df(
        spark,
        "roster_rows",
        roster_rows((1, "JOSÉ", "0"), (1, "ANA", "0"), (2, "JOSÉ", "012345")),
    )
    corrections = [
        ("1", "JOS?", "12345"),
        ("2", "EVA", "22222"),
        ("x", "JOS?", "33333"),
        (None, None, "44444"),
    ]
    sheet_df = spark.createDataFrame(corrections, ["row_ord", "name", "id"]).drop(
        *dropped
    )
    actual = rows(
        reconcile_corrections(sheet_df, records_df, restore_digits=False), "name", "id"
    )
    assert to_multiset(actual) == to_multiset(
        [(first_name, "12345"), *(row[1:] for row in corrections[1:])]
    )


def test_reencoded_sheet_with_numeric_ids_does_not_duplicate_participants(
    spark, tmp_path, out_dir
):
    id_by_name = {"ŁUCJA": "55501234", "MUÑOZ": "0123456", "MU„OZ": "0"}
    entries = roster_rows(
        *((1, name, "0") for name in id_by_name), (2, "MUÑOZ", "0123456")
    )
    cycle.audit_rosters(spark, write_tables(tmp_path, roster_rows=entries), out_dir)
    workspace = stages.Workspace(spark, out_dir)
    path = tmp_path / "campo.csv"
    records = read_sheet_records(workspace.invalid_sheet)
    with path.open("w", newline="", encoding="mac_roman", errors="replace") as file:
        writer = csv.DictWriter(file, records[0], lineterminator="\r")
        writer.writeheader()
        writer.writerows(
            record | {"Identificacion": int(id_by_name[record["Nombre"]])}
            for record in records
        )

    assert cli.main(["finish_review", out_dir, "--corrections", str(path)]) == 0
    assert to_multiset(
        rows(workspace.corrected_records.read(), "name", "id")
    ) == to_multiset([*id_by_name.items(), ("MUÑOZ", "0123456")])
    assert workspace.participants.read().count() == 3
    applied = rows(
        workspace.answers.read().filter("outcome = 'applied'"),
        "returned_name",
        "returned_id",
        "state",
    )
    assert sorted(applied) == [
        ("?UCJA", "55501234", "restored"),
        ("MU„OZ", "123456", "restored"),
    ]
