"""Tests for applying returned review sheets and merging incremental edits."""

from datetime import timedelta

import pytest

from tallyroll.errors import MissingColumnError
from tallyroll.operators import edits
from tallyroll.operators.corrections import correct, build_correction_rules
from tallyroll.plans import review, upkeep, upkeep_sql
from tallyroll.sources.dataset import load_rosters, load_table
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.versions import get_latest_version
from tests import made_up
from tests.support import (
    NOON,
    to_multiset,
    make_correction_rows,
    make_decision_rows,
    create_table_df,
    roster_rows,
    rows,
    fetch_sql_rows,
    write_tables,
)

FIRST, SECOND = "Mantener_ID1", "Mantener_ID2"
RECORDS = roster_rows(
    (1, "ANA", "A"), (2, "ANA", "B"), (1, None, "C"), (1, "EVA", None)
)


def get_corrected_ids(spark, decisions=(), corrections=(), without=()) -> list:
    corrected_df = correct(
        create_table_df(spark, "roster_rows", RECORDS),
        create_table_df(spark, "alert_decisions", make_decision_rows(*decisions)),
        create_table_df(
            spark, "id_corrections", make_correction_rows(*corrections)
        ).drop(*without),
    )
    return [identifier for _, identifier in sorted(rows(corrected_df, "row_ord", "id"))]


def count_rows_in_latest_version(spark, table_dir: str) -> int:
    return spark.read.parquet(get_latest_version(spark, table_dir).path).count()


@pytest.mark.parametrize(
    ("decisions", "expected"),
    [
        pytest.param([("A", "B", FIRST)] * 2, ["A", "A", "C", None], id="repeated"),
        pytest.param(
            [("A", "B", SECOND), ("B", "C", SECOND)],
            ["B", "C", "C", None],
            id="one hop",
        ),
        pytest.param(
            [("B", "A", FIRST), ("B", "C", SECOND)],
            ["C", "C", "C", None],
            id="two passes",
        ),
        pytest.param(
            [("A", "B", FIRST), ("B", "A", FIRST)], ["B", "A", "C", None], id="swap"
        ),
        pytest.param(
            [("A", "A", FIRST), ("B", "A", FIRST)], ["A", "B", "C", None], id="conflict"
        ),
        pytest.param(
            [("A", None, FIRST), ("B", None, SECOND)], ["A", "B", "C", "A"], id="nulls"
        ),
        pytest.param(
            [("A", "B", "otro"), ("A", "B", None, "Z")],
            ["A", "B", "C", None],
            id="no rule",
        ),
    ],
)
def test_decisions_remap_ids(spark, decisions, expected):
    assert get_corrected_ids(spark, decisions) == expected


def test_corrections_match_on_exact_name_and_source(spark):
    sheet = [
        ("ANA", "Base 1", "0"),
        (None, "Base 1", "N"),
        ("eva", "Base 1", "E"),
        ("EVA", "Base 1", "NA"),
    ]
    assert get_corrected_ids(spark, corrections=sheet) == ["0", "B", "N", None]
    assert get_corrected_ids(spark, corrections=sheet, without=["source"]) == [
        "0",
        "0",
        "N",
        None,
    ]


def test_corrections_require_name_column(spark):
    with pytest.raises(MissingColumnError, match="'name'"):
        build_correction_rules(
            create_table_df(spark, "id_corrections", []).drop("name")
        )


def test_shared_ids_are_split_only_when_reassignment_is_unambiguous(spark, tmp_path):
    cases = [
        ("Ana Paz Ruiz", "F", "11111", "11111", "kept"),
        ("Ana Paz Ruiz", "F", "11111", "11111", "kept"),
        ("Ana Paz", None, "11111", "11111", "kept"),
        ("Íñigo Paz Ruiz", "M", "11111", "11119", "moved_by_elimination"),
        ("Paz Ruiz Inigo", None, "11111", "11119", "moved_by_elimination"),
        ("Eva Mora", None, "22222", "22229", "moved_by_name"),
        ("Eva Mora", None, "22222", "22229", "moved_by_name"),
        ("Marcos Mora", None, "22222", "22222", "kept"),
        ("Éva Mora", None, "22229", "22229", None),
        ("Alba Soto", None, "33333", "33333", "kept"),
        ("Alba Soto", None, "33333", "33333", "kept"),
        ("Benito Soto", None, "33333", "33333", "unresolved"),
        ("Carmen Soto", None, "33333", "33333", "unresolved"),
        ("Mario Paz Ruiz", None, "55555", "55559", "moved_by_name"),
        ("Mario Paz Ruis", None, "55555", "55559", "moved_by_name"),
        ("Maria Paz Ruiz", None, "55555", "55555", "kept"),
        ("Mario Paz Ruiz", None, "55559", "55559", None),
        ("Cruz Vega Sol", "M", "66666", "66669", "moved_by_name"),
        ("Cruz Vega", "F", "66666", "66666", "kept"),
        ("Cruz Vega Sol", "M", "66669", "66669", None),
        ("Ana Lara", None, "77777", "77777", "unresolved"),
        ("Zoilo Lara", None, "77777", "77777", "unresolved"),
        ("Rosa León", None, "88888", "88888", "kept"),
        ("Rosa León", None, "88888", "88888", "kept"),
        ("Roza León", None, "88888", "88888", "unresolved"),
        ("Olga Ríos", None, "0", "0", None),
        ("Hugo Lara", None, "0", "0", None),
    ]
    id_mapping = {"0": "44449", **{digit * 5: f" {digit * 4}9" for digit in "1235678"}}
    owner_names = {
        "55555": "Maria Paz Ruiz",
        "77777": " zoilo lará",
        "33333": "Carmen Soto Gil",
    }
    data_dir = write_tables(
        tmp_path,
        roster_rows=roster_rows(
            *(
                (1, name, identifier, {"sex": sex})
                for name, sex, identifier, *_ in cases
            )
        ),
        alert_decisions=make_decision_rows(
            *((old_id, old_id, None, new_id) for old_id, new_id in id_mapping.items())
        ),
        shared_id_owners=[
            {"decision_row": row, "name": owner_names.get(old_id)}
            for row, old_id in enumerate(id_mapping, start=1)
        ],
    )

    def collect_outcomes(job) -> list[tuple]:
        return rows(job(spark, data_dir).orderBy("row_ord"), "old_id", "id", "outcome")

    assert collect_outcomes(review.split_shared_ids) == [case[2:] for case in cases]
    assigned_ids = {"Zoilo Lara": "77779", "Carmen Soto": "33339"}
    expected = [
        (
            (case[2], assigned_ids[case[0]], "moved_by_analyst")
            if case[0] in assigned_ids
            else case[2:]
        )
        for case in cases
    ]
    expected[expected.index(("77777", "77777", "unresolved"))] = (
        "77777",
        "77777",
        "kept",
    )
    assert collect_outcomes(review.split_by_named_owners) == expected


def test_twin_siblings_sharing_an_id_get_distinct_ids(spark, data_root):
    shared_ids = ["827813725774", "626162121934", "148516081380", "802756461658"]
    split_df = review.split_shared_ids(spark, str(data_root / "sf0.1"))
    actual = {
        (old_id, name.split()[0], new_id)
        for _, name, old_id, new_id, _ in rows(
            split_df.filter(split_df.old_id.isin(shared_ids))
        )
    }
    assert {name for old_id, name, new_id in actual if old_id != new_id} == {
        "IGACHIRAN",
        "OGIGINAA",
        "ORPINELA",
        "UVUZÉA",
    }
    assert {name for old_id, name, new_id in actual if old_id == new_id} == {
        "IGACHIRA",
        "OGIGINA",
        "ORPINEL",
        "UVUZÉ",
        "UVUZE",
    }


def test_each_correction_job_writes_conflicts_table(spark, tmp_path):
    corrections = [
        ("ANA", "Base 1", "1"),
        ("ANA", "Base 1", "2"),
        ("ANA", "Base 2", "3"),
        ("EVA", "Base 1", "4"),
    ]
    data_dir = write_tables(
        tmp_path,
        roster_rows=RECORDS,
        alert_decisions=make_decision_rows(
            ("X", "A", FIRST), ("Y", "A", FIRST), ("B", "C", SECOND)
        ),
        id_corrections=make_correction_rows(*corrections),
    )
    outputs = Outputs(spark)
    for job, conflict in [
        (review.apply_decisions, (1, "A", 2)),
        (review.backfill_ids, ("ANA", "Base 1", 2)),
        (review.backfill_invalid_only, ("ANA", "Base 1", 2)),
    ]:
        job(spark, data_dir, f"{outputs.path}/{job.__name__}")
        assert rows(outputs.table(f"{job.__name__}/conflicts").read()) == [conflict]
    corrections_by_name_df = load_table(spark, data_dir, "id_corrections").drop(
        "source"
    )
    review.fill_in_ids(load_rosters(spark, data_dir), corrections_by_name_df, outputs)
    assert rows(outputs.table("conflicts").read()) == [("ANA", 3)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upkeep.roster_upsert, "roster"),
        (upkeep.participant_table_merge, "merged_participants"),
        (upkeep.alert_queue_refresh, "review_queue"),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, out_dir, job, table):
    first_run = rows(job(spark, awkward_dir, out_dir))
    assert to_multiset(rows(job(spark, awkward_dir, out_dir))) == to_multiset(first_run)
    assert count_rows_in_latest_version(spark, f"{out_dir}/{table}") == 0


def test_merge_handles_out_of_order_edits(spark, awkward_dir):
    roster = Outputs(spark).table("roster", keys=["row_ord"])
    roster.replace(edits.add_edit_metadata(load_rosters(spark, awkward_dir)))
    for remainder in (2, 0, 1, 2):
        batch_df = load_table(spark, awkward_dir, "roster_edits").filter(
            f"edit_id % 3 = {remainder}"
        )
        upkeep.merge_edits(roster, batch_df)
    actual = rows(
        edits.filter_not_deleted(roster.read()),
        "row_ord",
        *edits.EDITED_COLUMNS,
        "birth_date",
    )
    assert to_multiset(actual) == to_multiset(
        fetch_sql_rows(awkward_dir, upkeep_sql.ROSTER_UPSERT)
    )


def test_participant_merge_applies_superseding_edits(
    spark, awkward_dir, tmp_path, out_dir
):
    tables = made_up.generate_edge_case_tables()
    first_batch_dir = write_tables(
        tmp_path, **tables | {"roster_edits": tables["roster_edits"][::2]}
    )
    upkeep.participant_table_merge(spark, first_batch_dir, out_dir)
    merged_df = upkeep.participant_table_merge(spark, awkward_dir, out_dir)
    assert to_multiset(rows(merged_df)) == to_multiset(
        fetch_sql_rows(awkward_dir, upkeep_sql.PARTICIPANT_TABLE_MERGE)
    )


def test_queue_refresh_preserves_earlier_decisions(spark, tmp_path, out_dir):
    def refresh_queue(folder: str, ids: str, decisions: list[dict]):
        entries = roster_rows(*((1, "Ana", identifier) for identifier in ids.split()))
        data_dir = write_tables(
            tmp_path / folder, roster_rows=entries, alert_decisions=decisions
        )
        return sorted(rows(upkeep.alert_queue_refresh(spark, data_dir, out_dir)))

    known_ids = "11111 11111 55555 55555 88888 88888"
    earlier = make_decision_rows(
        ("11112", "11111", FIRST, "7", "visto"), ("55556", "55555", FIRST)
    )
    later = [
        {
            **make_decision_rows(("55556", "55555", SECOND))[0],
            "decided_at": NOON + timedelta(days=1),
        }
    ]
    refresh_queue("monday", f"{known_ids} 11112 55556 88889", earlier)
    assert refresh_queue("friday", f"{known_ids} 55556 88887", later) == [
        ("11112", "11111", FIRST, "stale"),
        ("55556", "55555", SECOND, "decided"),
        ("88887", "88888", None, "open"),
    ]
    queue_df = Outputs(spark, out_dir).table("review_queue", ["id_1", "id_2"]).read()
    assert rows(queue_df.filter("state = 'stale'"), "correct_id", "comments") == [
        ("7", "visto")
    ]
