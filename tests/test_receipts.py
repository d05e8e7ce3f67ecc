"""Tests for reconciling returned sheets with review queues and records. Names, IDs and corruption are synthetic."""

import csv
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context

import pytest
from pyspark.sql import functions as F

from tallyroll import cli, stages
from tallyroll.functions.spreadsheets import (
    CELL_LIMIT,
    as_saved,
    truncate_list_to_cell,
    is_different_number,
    is_rounded,
)
from tallyroll.operators.alerts import with_alert_key
from tallyroll.operators.corrections import trim_cells
from tallyroll.operators.receipts import NOTHING_TO_APPLY, OUTCOMES
from tallyroll.operators.reconciliation import mark_unedited, reconcile_decisions
from tallyroll.plans import cycle, files
from tallyroll.sources.dataset import load_corrections, load_decisions, load_records
from tallyroll.vocabulary import TRUNCATED_NAMES_SUFFIX
from tests.support import (
    to_multiset,
    create_table_df,
    roster_rows,
    rows,
    read_sheet_records,
    write_tables,
)

# Three people whose IDs a spreadsheet corrupts, each also listed under a mistyped ID, and three without a valid ID.
ENTRIES = roster_rows(
    *[(1, "ANA", "0123456"), (2, "ANA", "0123456"), (3, "ANA", "9123456")],
    *[
        (1, "EVA", "827814000111"),
        (2, "EVA", "827814000111"),
        (3, "EVA", "82781400011"),
    ],
    *[(1, "LUZ", "5550001"), (2, "LUZ", "5550001"), (3, "LUZ", "05550001")],
    *[(1, "IVO", "0"), (1, "TEO", "0"), (1, "NOA", "0077")],
)


def plain_saved(cell: str | None) -> str | None:
    if not re.fullmatch("[0-9]+", cell or ""):
        return cell
    return (
        f"{Context(6, ROUND_HALF_UP).create_decimal(cell):.5E}"
        if int(cell) >= 10**11
        else str(int(cell))
    )


def save_sheet_copy(sheet, path, get_edits, format_cell=str, drop_columns=()) -> str:
    records = [
        {column: format_cell(cell) for column, cell in (row | get_edits(row)).items()}
        for row in read_sheet_records(sheet)
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file,
            [column for column in records[0] if column not in drop_columns],
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def get_receipt_counts(receipt_df) -> dict:
    return {
        (sheet, outcome): (count, changed)
        for sheet, outcome, count, changed, _ in rows(receipt_df)
        if count
    }


@pytest.fixture(scope="module")
def audited(spark, tmp_path_factory):
    workspace = stages.Workspace(spark)
    cycle.audit_rosters(
        spark,
        write_tables(tmp_path_factory.mktemp("rosters"), roster_rows=ENTRIES),
        workspace.path,
    )
    return workspace


def test_as_saved_matches_decimal_rounding(spark):
    rng = random.Random(1)
    cells = [
        "".join(rng.choices("00459999", k=rng.choice([1, 2, 11, 12, 13, 300])))
        for _ in range(2000)
    ]
    cells += [
        "999999500000",
        None,
        "",
        "NA",
        "12 345",
        "１２３４５６７８９０１２",
        "-123456789012",
        "123456789012\n",
    ]
    saved_df = spark.createDataFrame(zip(cells), "cell string").withColumn(
        "saved", as_saved(F.col("cell"))
    )
    actual = rows(saved_df.withColumn("is_rounded", is_rounded(F.col("saved"))))
    assert actual == [
        (cell, plain_saved(cell), None if cell is None else "E" in plain_saved(cell))
        for cell in cells
    ]


@pytest.mark.parametrize(
    ("damage", "without"),
    [(str, ()), (plain_saved, ()), (plain_saved, ["Clave_Alerta"])],
)
def test_corrupted_and_intact_sheets_apply_same_corrections(
    spark, audited, tmp_path, damage, without
):
    def make_decision(row: dict) -> dict:
        return {"Decision_Analista": "Mantener_ID2" if row["Distancia"] == "1" else ""}

    path = save_sheet_copy(
        audited.alert_sheet, tmp_path / "alertas.csv", make_decision, damage, without
    )
    receipt_df = files.correct_from_files(spark, audited.path, decisions=path)
    entry_counts = Counter(
        rows(audited.corrected_records.read().filter("length(id) > 4"), "name", "id")
    )
    assert entry_counts == {
        ("ANA", "0123456"): 3,
        ("EVA", "827814000111"): 3,
        ("LUZ", "5550001"): 3,
    }
    assert get_receipt_counts(receipt_df) == {
        ("decisions", "applied"): (3, 3),
        ("decisions", "no_rule"): (1, 0),
        ("corrections", "no_rule"): (3, 0),
    }
    states = rows(audited.answers.read().filter("outcome = 'applied'"), "state")
    assert states == [("intact" if damage is str else "restored",)] * 3


def test_is_different_number_ignores_spreadsheet_formatting_and_rounding(spark):
    rng, equivalent, different = random.Random(4), [], []
    for length in [1, 7, 11, 12, 15, 16, 17, 20, 300] * 30:
        cell = (
            rng.choice(["", "00"])
            + rng.choice("1239")
            + "".join(rng.choices("0459999", k=length - 1))
        )
        scientific = [
            f"{Context(n, ROUND_HALF_UP).create_decimal(cell):.{n - 1}E}"
            for n in (1, 3, 6, 15)
        ]
        fixed_point = [
            f"{Context(15, rounding).create_decimal(cell):f}"
            for rounding in (ROUND_DOWN, ROUND_HALF_UP)
        ]
        equivalent += [
            (cell, value)
            for value in (
                cell,
                cell.zfill(25),
                scientific[2].replace(".", ","),
                *scientific,
                *fixed_point,
            )
        ]
        changed = "6" + str(int(cell))[1:]
        different += [
            (cell, value) for value in (changed, plain_saved(changed), f"{cell}0", "7")
        ]
    equivalent += [
        ("12-3", "45000"),
        ("12345", "#VALUE!"),
        ("12345", None),
        (None, "1"),
        ("9" * 400, "1.00000E+400"),
    ]
    different += [("827814000111", "827814000112"), ("827814000111", "8.27816E+11")]
    pairs_df = spark.createDataFrame(
        equivalent + different, "cell string, returned string"
    )
    actual = rows(
        pairs_df.withColumn(
            "is_another", is_different_number(F.col("cell"), F.col("returned"))
        )
    )
    assert actual == [(*pair, False) for pair in equivalent] + [
        (*pair, True) for pair in different
    ]


def test_decision_is_rejected_when_ids_differ_from_alert(spark, audited, tmp_path):
    alert_keys = {
        row["ID_Sospechoso_1"]: row["Clave_Alerta"]
        for row in read_sheet_records(audited.alert_sheet)
    }
    overwritten_id = {"ID_Sospechoso_2": "7123456"}
    misaligned_key = {"Clave_Alerta": alert_keys["9123456"]}

    def make_decision(row: dict) -> dict:
        bad_edit = {"9123456": overwritten_id, "82781400011": misaligned_key}.get(
            row["ID_Sospechoso_1"], {}
        )
        return {
            "Decision_Analista": "Mantener_ID2" if row["Distancia"] == "1" else "",
            **bad_edit,
        }

    path = save_sheet_copy(
        audited.alert_sheet, tmp_path / "alertas.csv", make_decision, plain_saved
    )
    receipt_counts = get_receipt_counts(
        files.correct_from_files(spark, audited.path, decisions=path)
    )
    assert (
        receipt_counts["decisions", "applied"],
        receipt_counts["decisions", "unmatched"],
    ) == ((1, 1), (2, 0))
    assert rows(audited.change_log.read()) == [(9, 2, "05550001", "5550001")]
    assert sorted(
        rows(audited.answers_set_aside.read(), "reason", "id_2", "returned_2")
    ) == [
        ("ids_altered", "0123456", "7123456"),
        ("ids_altered", "0123456", "8.27814E+11"),
    ]


def test_rounded_ids_are_rejected_without_merging_people(
    spark, audited, tmp_path, caplog
):
    new_ids = {"IVO": "700000111111", "TEO": "700000222222", "NOA": "77777"}
    path = tmp_path / "campo.csv"
    save_sheet_copy(
        audited.invalid_sheet,
        path,
        lambda row: {"Identificacion": new_ids[row["Nombre"]]},
        plain_saved,
    )
    assert (
        cli.main(["correct_from_files", audited.path, "--corrections", str(path)]) == 0
    )
    assert rows(audited.change_log.read()) == [(12, 3, "0077", "77777")]
    rejected_df = audited.answers_set_aside.read()
    expected = [(name, "7.00000E+11", "rounded") for name in ("IVO", "TEO")]
    assert sorted(rows(rejected_df, "name", "new_id", "reason")) == expected
    assert all(
        file.endswith("/campo.csv") and record_no
        for file, record_no in rows(rejected_df, "file", "record_no")
    )
    assert (
        "corrections: 2 rows rounded" in caplog.text
        and "1 rows applied, 1 entries changed" in caplog.text
    )

    assert f"decisions: {NOTHING_TO_APPLY}" in caplog.text
    assert [
        row["Hoja"] for row in read_sheet_records(audited.receipt_sheet) if row["Aviso"]
    ] == ["decisions"]


def test_decisions_match_alerts_only_by_known_key_or_unambiguous_ids(
    spark, no_broadcast
):
    pairs = [
        ("01234", "1234"),
        ("1234", "01234"),
        ("827814000111", "A"),
        ("7", ""),
        (None, None),
    ]
    alerts_df = with_alert_key(spark.createDataFrame(pairs, "id_1 string, id_2 string"))
    alert_keys = [key for *_, key in rows(alerts_df)]
    returned_rows = [
        (1, "1234", "1234", f" {alert_keys[1].lower()} "),
        (2, "8,27814E+11", "A", None),
        (3, "7", None, alert_keys[3]),
        (4, "", None, alert_keys[4]),
        (5, "01234", "1234", "K123"),
    ]
    sheet_df = spark.createDataFrame(
        returned_rows, "decision_row long, id_1 string, id_2 string, alert_key string"
    )

    def reconcile(decisions_df) -> list[tuple]:
        return [
            row[1:]
            for row in sorted(
                rows(
                    reconcile_decisions(decisions_df, alerts_df),
                    "decision_row",
                    "id_1",
                    "id_2",
                    "state",
                )
            )
        ]

    unmatched = (None, None, "unmatched")
    common_rows = [("7", "", "restored"), (None, None, "intact")]
    assert reconcile(sheet_df) == [
        (*pairs[1], "restored"),
        unmatched,
        *common_rows,
        unmatched,
    ]
    assert reconcile(sheet_df.drop("alert_key")) == [
        unmatched,
        (*pairs[2], "restored"),
        *common_rows,
        (*pairs[0], "intact"),
    ]


@pytest.mark.parametrize("dropped", [[], ["row_ord"], ["row_ord", "source"]])
def test_only_edited_rows_count_as_answers(spark, dropped):
    queue_df = create_table_df(
        spark,
        "roster_rows",
        roster_rows(*((1, "ANA", old_id) for old_id in ("0", "0", "0987", "X1", "0"))),
    )
    answers = [
        ("1", "55555"),
        ("2", " 0"),
        ("3", "987"),
        ("4", "X1"),
        (None, "0"),
        ("nueva", "77777"),
    ]
    sheet_df = spark.createDataFrame(
        [("ANA", "Base 1", *answer) for answer in answers],
        ["name", "source", "row_ord", "id"],
    )
    marked = rows(mark_unedited(sheet_df.drop(*dropped), queue_df), "id", "is_unedited")
    assert len(marked) == 6 and sorted(
        new_id for new_id, is_unedited in marked if not is_unedited
    ) == ["55555", "77777"]


def reference_review(
    entries: list[tuple], decisions: list[tuple], corrections: list[tuple]
) -> tuple[dict, Counter]:
    """Compute each entry's final ID and the expected receipt rows in plain Python, one answer at a time."""
    ids = {row_ord: identifier for row_ord, _, _, identifier in entries}
    name_keys = {row_ord: (name, source) for row_ord, name, source, _ in entries}
    passes = [
        (
            "decisions",
            ids,
            [
                (id_2, id_1)
                for id_1, id_2, decision in decisions
                if decision == "Mantener_ID1"
            ],
        ),
        (
            "decisions",
            ids,
            [
                (id_1, id_2)
                for id_1, id_2, decision in decisions
                if decision == "Mantener_ID2"
            ],
        ),
        (
            "corrections",
            name_keys,
            [
                ((name, source), new_id if new_id != "NA" else None)
                for name, source, new_id in corrections
            ],
        ),
    ]
    outcome_counts = Counter()
    changed_rows = defaultdict(set)
    outcome_counts["decisions", "no_rule"] = (
        len(decisions) - len(passes[0][2]) - len(passes[1][2])
    )
    for sheet, join_keys, answers in passes:
        valid_rules = [
            (key, new_id)
            for key, new_id in answers
            if new_id and not re.fullmatch(r"[0-9]+([.,][0-9]+)?E\+[0-9]+", new_id)
        ]
        updates = {}
        for key, new_id in answers:
            matched_rows = [row_ord for row_ord in ids if join_keys[row_ord] == key]
            rows_to_update = [
                row_ord for row_ord in matched_rows if ids[row_ord] != new_id
            ]
            target_ids = {
                target_id for rule_key, target_id in valid_rules if rule_key == key
            }
            conditions = [
                not new_id,
                (key, new_id) not in valid_rules,
                len(target_ids) > 1,
                not matched_rows,
                not rows_to_update,
                True,
            ]
            outcome_counts[sheet, OUTCOMES[conditions.index(True)]] += 1
            updates |= (
                {} if any(conditions[:-1]) else dict.fromkeys(rows_to_update, new_id)
            )
        ids |= updates
        changed_rows[sheet, "applied"] |= updates.keys()
    receipt_keys = [
        (sheet, outcome)
        for sheet in ("decisions", "corrections")
        for outcome in OUTCOMES
    ]
    return ids, to_multiset(
        (*receipt_key, outcome_counts[receipt_key], len(changed_rows[receipt_key]))
        for receipt_key in receipt_keys
    )


def test_receipt_and_records_match_reference_implementation(
    spark, awkward_dir, out_dir, no_broadcast
):
    def corrupt_some_cells(sheet_df, column: str):
        return sheet_df.withColumn(
            column,
            F.when(F.hash("*") % 3 == 0, as_saved(F.col(column))).otherwise(
                F.col(column)
            ),
        )

    workspace = stages.Workspace(spark, out_dir)
    records_df = workspace.records.replace(load_records(spark, awkward_dir))
    decisions_df = corrupt_some_cells(load_decisions(spark, awkward_dir), "id_2")
    corrections_df = corrupt_some_cells(load_corrections(spark, awkward_dir), "id")
    workspace.alert_sheet.write(decisions_df)
    workspace.invalid_sheet.write(corrections_df)
    receipt_df = files.correct_from_files(spark, out_dir, only_invalid=False).drop(
        "notice"
    )

    expected_ids, expected = reference_review(
        rows(records_df, "row_ord", "name", "source", "id"),
        rows(trim_cells(decisions_df), "id_1", "id_2", "decision"),
        rows(trim_cells(corrections_df), "name", "source", "id"),
    )
    assert to_multiset(rows(receipt_df)) == expected and {
        outcome for _, outcome, count, _ in expected if count
    } == set(OUTCOMES)
    corrected_df = workspace.corrected_records.read()
    assert dict(rows(corrected_df, "row_ord", "id")) == expected_ids
    assert to_multiset(rows(corrected_df.drop("id"))) == to_multiset(
        rows(records_df.drop("id"))
    )
    rejected_counts = {
        (sheet, outcome): count
        for sheet, outcome, count, _ in expected
        if count and outcome in OUTCOMES[1:4]
    }
    assert (
        Counter(rows(workspace.answers_set_aside.read(), "sheet", "reason"))
        == rejected_counts
    )


def test_list_is_truncated_only_above_cell_limit(spark):
    lists = [
        "A" * CELL_LIMIT,
        "A" * (CELL_LIMIT + 1),
        " | ".join(["😀" * 97] * 200),
        None,
    ]
    actual = rows(
        spark.createDataFrame(zip(lists), "names string"),
        truncate_list_to_cell(F.col("names"), " | ", "…"),
    )
    assert actual == [
        (lists[0],),
        ("…",),
        (" | ".join(["😀" * 97] * 163 + ["…"]),),
        (None,),
    ]


def test_names_sheet_lists_all_names_when_alert_cell_is_truncated(
    spark, tmp_path, out_dir
):
    names = [f"PERSONA SIN DOCUMENTO {i * 7 % 2000}" for i in range(2000)]
    entries = roster_rows(
        *((1, name, "0") for name in [*names, None]),
        (1, "ANA", "12345"),
        (1, None, "12346"),
    )
    cycle.audit_rosters(spark, write_tables(tmp_path, roster_rows=entries), out_dir)

    workspace = stages.Workspace(spark, out_dir)
    assert rows(workspace.alerts.read().filter("id_1 = '0'"), "names") == [
        (" | ".join([*names, "NA"]),)
    ]
    alerts = {
        row["ID_Sospechoso_1"]: row for row in read_sheet_records(workspace.alert_sheet)
    }
    *displayed, suffix = alerts["0"]["Nombres_Asociados"].split(" | ")
    assert (
        len(alerts["0"]["Nombres_Asociados"]) <= CELL_LIMIT
        and displayed == names[: len(displayed)]
        and suffix == TRUNCATED_NAMES_SUFFIX
    )
    expected = [
        *(("0", name) for name in [*names, "NA"]),
        ("12345", "ANA"),
        ("12346", "NA"),
    ]
    actual = [tuple(row.values()) for row in read_sheet_records(workspace.names_sheet)]
    assert actual == [
        (identifier, name, alerts[identifier]["Clave_Alerta"])
        for identifier, name in expected
    ]
