"""Tests for loading rosters and sheets. The corrupt and irregularly formatted files are synthetic."""

import csv
import io
import random
import re
import sys
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyroll.errors import MissingColumnError, MissingInputError
from tallyroll.functions.text import WHITE_SPACE
from tallyroll.operators.records import union_rosters
from tallyroll.plans import cycle, review
from tallyroll.sources import returned
from tallyroll.sources.folders import RosterFolder, read_folders
from tests.support import (
    NOON,
    to_multiset,
    rows,
    build_sheet_xml,
    build_workbook,
    write_tables,
)

PROGRAMS = [
    {"file_name": "a.xlsx", "source": "Base 1", "source_ord": 1},
    {"file_name": "b.xlsx", "source": "Base 2", "source_ord": 2},
]
ROSTER_WORKBOOK = build_workbook(
    build_sheet_xml(
        ["Sede", " Identificacion ", "Nombre", "Nombre"],
        ["Alto", 1.2e10, " ana ", "otra"],
        [None, " "],
        ["Bajo"],
        [None, "007", "NA", None, "suelta"],
    ),
    build_sheet_xml(["Nombre", "Identificacion"], ["borrador", 1]),
)


def make_file_store_rows(*files: tuple[str, bytes]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "folder": "f",
            "file_name": name,
            "modified_at": NOON,
            "content": content,
        }
        for file_id, (name, content) in enumerate(files, start=1)
    ]


@pytest.fixture
def store_dir(tmp_path):
    files = make_file_store_rows(
        ("a.xlsx", ROSTER_WORKBOOK),
        ("A.xlsx", ROSTER_WORKBOOK),
        ("a.xlsx", ROSTER_WORKBOOK[:-30]),
        ("a.xlsx", ROSTER_WORKBOOK.replace(b"borrador", b"BORRADOR")),
        (
            "a.xlsx",
            build_workbook(build_sheet_xml(["Nombre", "Identificación"], ["Ana", 1])),
        ),
        (
            "a.xlsx",
            build_workbook(
                build_sheet_xml([], ["Nombre", "Identificacion"], ["Ana", 1])
            ),
        ),
        (
            "a.xlsx",
            build_workbook(build_sheet_xml(["Nombre", "Identificacion"], [" ", None])),
        ),
        ("a.xlsx", b""),
    )
    return write_tables(tmp_path, programs=PROGRAMS, roster_workbooks=files)


@pytest.mark.parametrize("job", [cycle.workbook_count_run])
def test_strict_mode_error_identifies_missing_workbook(spark, store_dir, job):
    with pytest.raises(MissingInputError, match=r"b\.xlsx \(Base 2\)"):
        job(spark, store_dir, strict=True)


def parse_exports(exports: list[dict]) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Parse exports with Python's csv module and return entries, malformed records and rejected files."""
    entries, malformed, rejected = [], [], []
    for export in exports:
        lines = io.StringIO(export["content"].removeprefix("\ufeff"), newline="")
        parsed = [
            [cell.strip(WHITE_SPACE) for cell in row]
            for row in csv.reader(lines)
            if row
        ]
        header, *records = parsed or [[]]
        if not {"Nombre", "Identificacion"} <= set(header):
            rejected.append((export["file_id"],))
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) == len(header):
                cells = (
                    record[header.index(column)] or None
                    for column in ("Nombre", "Identificacion")
                )
                entries.append((export["file_id"], record_no, export["source"], *cells))
            else:
                malformed.append((export["file_id"], record_no))
    return entries, malformed, rejected


def test_returned_files_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'id,notes,name,source\n007,x, ANA ,Base 1\n"",,,""\n'
    )
    (tmp_path / "two.csv").write_text("Nombre,Identificacion\nLUIS,NA\n")
    assert to_multiset(
        rows(returned.read_corrections(spark, str(tmp_path)))
    ) == to_multiset([("ANA", "007", "Base 1"), (None, "", ""), ("LUIS", "NA", None)])
    assert returned.read_corrections(spark, str(tmp_path / "two.csv")).columns == [
        "name",
        "id",
    ]
    assert rows(
        review.count_returned_corrections(spark, str(tmp_path / "two.csv"))
    ) == [(None, 1, 0)]

    (tmp_path / "three.csv").write_text("id,source\n1,Base 1\n")
    with pytest.raises(MissingColumnError, match="three.csv has no column 'name'"):
        returned.read_corrections(spark, str(tmp_path))


def test_reads_decisions_from_workbook_with_spanish_headers(spark, tmp_path):
    headers = ["ID_Sospechoso_1", "ID_Sospechoso_2", "Distancia", "Decision_Analista"]
    path = tmp_path / "alertas.xlsx"
    path.write_bytes(
        build_workbook(
            build_sheet_xml(headers, [12345679, "012345678", 1, " Mantener_ID2"])
        )
    )
    assert rows(returned.read_decisions(spark, str(path))) == [
        ("12345679", "012345678", "Mantener_ID2")
    ]


def test_read_folders_enforces_declared_schema(spark, tmp_path):
    schema = StructType.fromDDL(
        "row_ord bigint, name string, id string, birth_date date"
    )
    (tmp_path / "text.csv").write_text(
        'id,extra,birth_date,name,row_ord\n007,x,2001-02-03," a\n",1\n'
    )
    (tmp_path / "nameless.csv").write_text("id,row_ord\n1,1\n")
    pq.write_table(
        pa.table({"name": ["b"], "id": [12345678.0], "row_ord": [1]}),
        tmp_path / "typed",
    )

    def read_rosters(*files: str):
        folders = [
            RosterFolder(
                f"Base {source_ord}",
                source_ord,
                str(tmp_path / file),
                file.partition(".")[2] or "parquet",
            )
            for source_ord, file in enumerate(files, start=1)
        ]
        return rows(read_folders(spark, folders, schema))

    assert read_rosters("text.csv", "typed") == [
        (1, " a\n", "007", date(2001, 2, 3), "Base 1", 1),
        (1, "b", "12345678", None, "Base 2", 2),
    ]
    with pytest.raises(MissingInputError, match="Base 2"):
        read_rosters("typed", "absent")
    with pytest.raises(MissingColumnError, match="'Base 2' has no column 'name'"):
        read_rosters("typed", "nameless.csv")


def test_union_rosters_merges_schemas_and_reports_roster_with_missing_column(spark):
    def create_roster_df(**columns):
        return spark.createDataFrame(pa.table({"row_ord": [1], **columns}))

    rosters = {
        "Huerta": create_roster_df(
            Nombre=["ana"], Identificacion=[1e5], Fuente_Datos=["old"], **{"n.º": [7]}
        ),
        "Aula": create_roster_df(
            name=pa.nulls(1, pa.string()), id=[" 100000"], **{"n.º": ["siete"]}
        ),
        "Taller": create_roster_df(
            nombre=["luis"], identificacion=[5], source=["old"], sede=["Alto"]
        ),
    }
    records_df = union_rosters(rosters)
    assert sorted(records_df.columns) == [
        "id",
        "n.º",
        "name",
        "row_ord",
        "sede",
        "source",
        "source_ord",
    ]
    assert rows(records_df, "source_ord", "source", "name", "id", "`n.º`", "sede") == [
        (1, "Huerta", "ANA", "100000", "7", None),
        (2, "Aula", None, "100000", "siete", None),
        (3, "Taller", "LUIS", "5", None, "Alto"),
    ]
    with pytest.raises(MissingColumnError, match="'Coro' has no column 'id'"):
        union_rosters({**rosters, "Coro": create_roster_df(nombre=["eva"])})
