"""Tests for ingesting files saved by spreadsheet applications. Names, IDs and malformed records are synthetic."""

import csv
import io
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyroll.errors import (
    MalformedRecordError,
    MissingColumnError,
    FileReconciliationError,
)
from tallyroll.plans import review
from tallyroll.session import changed_settings
from tallyroll.sources import csv_records, returned
from tallyroll.storage.outputs import Outputs
from tests.support import to_multiset, rows, build_sheet_xml, build_workbook

CSV_FORMATS = list(
    product(",;\t", ["utf-8", "utf-8-sig", "cp1252"], ["\n", "\r\n", "\r"])
)
NAMES = [
    "PAZ, ANA; LUZ",
    'DI "X" \\',
    "UNO\nDOS\r\nTRES\rY",
    "NA",
    "#ALBA",
    "ÍÑIGO “€” Œ",
]


def saved(records, separator=",", encoding="utf-8", line_end="\n") -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode(encoding)


def test_detects_separator_encoding_and_line_ending(spark, tmp_path):
    # The first non-ASCII character appears far into the file.
    records = [("ANA", "1")] * 3000 + [(name, "007") for name in NAMES] + [(None, None)]
    for i, csv_format in enumerate(CSV_FORMATS):
        lines = [
            ("Nombre", "Identificacion", "Año, mes; día"),
            *((*record, None) for record in records),
        ]
        column_order = slice(None, None, 1 if i % 2 else -1)
        (tmp_path / f"hoja [{i}] 100%.csv").write_bytes(
            saved([line[column_order] for line in lines], *csv_format)
        )
    result_df = returned.read_returned_sheet(spark, str(tmp_path), ["name", "id"])
    assert to_multiset(rows(result_df, "name", "id", "separator")) == to_multiset(
        (*record, csv_format[0]) for record in records for csv_format in CSV_FORMATS
    )


def test_large_csv_is_read_in_chunks_for_any_line_ending(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(csv_records, "_LONGEST_PIECE", 1000)
    records = [(NAMES[i % 6] if i < 12 else "ANA", f"{i:06d}") for i in range(3000)]
    for i, line_end in enumerate(["\n", "\r", "\r\n"]):
        content = saved([("Nombre", "Identificacion"), *records], line_end=line_end)
        (tmp_path / f"hoja [{i}] 100%.csv").write_bytes(content)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        chunks = rows(csv_records._pieces(spark, str(tmp_path)), "piece")
        actual = rows(
            returned.read_returned_sheet(spark, str(tmp_path), ["name", "id"]),
            "record_no",
            "name",
            "id",
        )
    assert max(len(chunk) for (chunk,) in chunks) < 100
    assert to_multiset(actual) == to_multiset(
        [(record_no, *record) for record_no, record in enumerate(records, start=1)] * 3
    )
    assert (
        "FileScan text" in written_plans[-2] and "binaryFile" not in written_plans[-2]
    )


def test_malformed_records_are_quarantined_or_fail_the_job(spark, tmp_path, out_dir):
    path = tmp_path / "campo.csv"
    path.write_text(
        "name,source,id\nPAZ, ANA,Base 1,1234567\nEVA,Base 1,7654321\nLUIS,55555\nOLGA,Base 1,NA\n"
    )
    with pytest.raises(MalformedRecordError, match="campo.csv"):
        returned.read_corrections(spark, str(path))

    outputs = Outputs(spark, out_dir)
    assert rows(review.count_returned_corrections(spark, str(path), out_dir)) == [
        ("Base 1", 2, 1)
    ]
    assert rows(outputs.table("correction_total").read()) == [(2, 1)]
    quarantined = rows(outputs.table("malformed_records").read(), "file", "record")
    assert sorted(record for _, record in quarantined) == [
        "LUIS,55555",
        "PAZ, ANA,Base 1,1234567",
    ]
    assert all(file.endswith("/campo.csv") for file, _ in quarantined)


def test_decisions_in_mixed_formats_are_ingested_into_one_table(spark, tmp_path):
    headers = [
        "Fila",
        "ID_Sospechoso_1",
        "ID_Sospechoso_2",
        "Decision_Analista",
        "ID_Correcto",
        "Comentarios",
    ]
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(build_sheet_xml(headers, [1, "01", "02", " ", None, "sí"]))
    )
    (tmp_path / "b.csv").write_bytes(
        saved([headers, [2, "NA", "03", "Mantener_ID1 ", " ", "sí"]], ";", "cp1252")
    )
    assert sorted(rows(review.ingest_returned_decisions(spark, str(tmp_path)))) == [
        (1, "01", "02", None, None, "sí", None),
        (2, "NA", "03", "Mantener_ID1", None, "sí", ";"),
    ]
    (tmp_path / "c.xlsx").write_bytes(
        build_workbook(build_sheet_xml(headers[:3] + headers[4:]))
    )
    with pytest.raises(MissingColumnError, match="c.xlsx has no column 'decision'"):
        review.ingest_returned_decisions(spark, str(tmp_path))


def test_unclosed_quotes_and_mixed_line_endings_do_not_drop_records(
    spark, tmp_path, out_dir
):
    header = "Nombre,Fuente_Datos,Identificacion,Notas"
    malformed_line = 'EVA,Base 1,77777,"dice que si'
    lines = [f"P{i},Base {i % 2},{i or 'NA'}," for i in range(100)]
    contents = {
        "plain": "\n".join([header, *lines, ""]),
        "quote": "\n".join([header, lines[0], malformed_line, *lines[1:], ""]),
        "cr": "\r".join([header, *lines]),
        "header": f"\n{header}\r\n" + "\n".join([*lines, "", ""]),
        "mixed": header
        + "".join(["\n", "\r", "\r\n"][i % 3] + line for i, line in enumerate(lines)),
    }
    folder = tmp_path / "returned"
    outputs = Outputs(spark, out_dir)
    folder.mkdir()
    for file_stem, content in contents.items():
        (folder / f"{file_stem}.csv").write_bytes(content.encode())
    counts_df = review.count_returned_corrections(spark, str(folder), out_dir)
    assert sorted(rows(counts_df)) == [
        ("Base 0", 5 * 50, 5 * 49),
        ("Base 1", 5 * 50, 5 * 50),
    ]

    file_stem = F.regexp_extract("file", r"(\w+)\.csv", 1)
    quarantined = rows(
        outputs.table("malformed_records").read().withColumn("file", file_stem)
    )
    assert quarantined == [("quote", 2, 3, malformed_line, "unclosed_quote")]
    file_stats_df = outputs.table("returned_files").read()
    assert sorted(
        rows(
            file_stats_df,
            file_stem,
            "lines_read",
            "lines_used",
            "records",
            "loaded",
            "quarantined",
        )
    ) == [
        ("cr", 101, 101, 100, 100, 0),
        ("header", 103, 103, 100, 100, 0),
        ("mixed", 101, 101, 100, 100, 0),
        ("plain", 101, 101, 100, 100, 0),
        ("quote", 102, 102, 101, 100, 1),
    ]


def test_malformed_records_do_not_affect_valid_records_in_fuzzed_csv(
    spark, tmp_path, no_broadcast
):
    rng = random.Random(2)
    columns = ["name", "id", "comments"]
    expected = []
    for i, (separator, _, line_end) in enumerate(CSV_FORMATS):
        content = saved([columns], separator, line_end=line_end)
        for record_no in range(1, 1000):
            cells = [
                "".join(rng.choices('a"\n\r,;', k=rng.choice([0, 1, 1, 2, 6])))
                for _ in columns
            ]
            corruption_draw = rng.random() if i % 2 else 1
            if corruption_draw < 0.1:
                cells[0] = f"a{cells[0]}" if i % 4 == 1 else ""
                content += (
                    saved([cells[:1] + [""]], separator)[:-1]
                    + f'"sin cerrar{line_end}'.encode()
                )
            else:
                content += saved(
                    [cells + ["de más"] * (corruption_draw < 0.15)],
                    separator,
                    line_end=line_end,
                )
            state, cells = (
                ("quarantined", [""] * 3)
                if corruption_draw < 0.15
                else ("loaded", cells)
            )
            expected.append(
                (
                    f"{i}.csv",
                    record_no,
                    state,
                    *(cell.strip() or None for cell in cells),
                )
            )
        (tmp_path / f"{i}.csv").write_bytes(content)
    result_df = review.recover_records(spark, str(tmp_path), columns)
    assert to_multiset(
        rows(result_df.withColumn("file", F.substring_index("file", "/", -1)))
    ) == to_multiset(expected)


def test_loads_supported_extensions_and_skips_notes_and_lock_files(spark, tmp_path):
    (tmp_path / "a.TSV").write_bytes(
        saved([("name", "id"), ("PAZ, ANA; LUZ", None)], "\t")
    )
    (tmp_path / "b.xlsm").write_bytes(
        build_workbook(build_sheet_xml(["name", "id"], ["EVA", "02"]))
    )
    (tmp_path / "~$b.xlsm").write_bytes(b"\x03ana")
    (tmp_path / "~c.csv").write_bytes(
        saved([("name", "id", "nota", "nota"), ("TEO", "03", "", "")])
    )
    (tmp_path / "notas.txt").write_text("faltan dos sedes")
    result_df = returned.read_corrections(spark, str(tmp_path))
    assert sorted(rows(result_df)) == [
        ("EVA", "02"),
        ("PAZ, ANA; LUZ", None),
        ("TEO", "03"),
    ]


def test_warns_about_records_enclosed_by_stray_quotes(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(
        'name;id;nota\nIVO;4;\nANA;1;"dice que\nEVA;2;\rLUZ;3;mide 5"\nTEO;5;\n'
    )
    (tmp_path / "b.csv").write_text(
        'name,id,nota\nNOA,6,"vino ayer\ny hoy, sola"\n\n"PAZ\nMORA",7,\n'
    )
    stats_table = Outputs(spark).table("account")
    assert (
        returned.read_corrections(spark, str(tmp_path), account=stats_table).count()
        == 5
    )
    assert to_multiset(
        rows(stats_table.read(), "enclosed_lines", "first_enclosing_line")
    ) == to_multiset([(2, 3), (0, None)])
    assert (
        "2 lines within quoted cells" in caplog.text
        and "at line 3 of" in caplog.text
        and "/a.csv" in caplog.text
    )


def test_handles_unescaped_quotes(spark, tmp_path, out_dir):
    lines = [
        "name,id",
        'ANA "LA FLACA",1',
        '"EVA" MORA,2',
        "IVO 5'8\",4",
        '"TEO,5',
        '"NOA',
        'PAZ",6',
        'LUZ,"3',
    ]
    (tmp_path / "campo.csv").write_text("\n".join(lines))
    result_df = review.recover_records(
        spark, str(tmp_path / "campo.csv"), ["name", "id"], out_dir
    )
    expected = [(1, 'ANA "LA FLACA"', "1"), (3, "IVO 5'8\"", "4"), (5, "NOA\nPAZ", "6")]
    assert (
        sorted(rows(result_df.filter("state = 'loaded'"), "record_no", "name", "id"))
        == expected
    )
    reasons = rows(
        Outputs(spark, out_dir).table("malformed_records").read(), "record_no", "reason"
    )
    assert sorted(reasons) == [
        (2, "stray_quote"),
        (4, "unclosed_quote"),
        (6, "unclosed_quote"),
    ]


@pytest.mark.parametrize(
    ("name", "content", "fault"),
    [
        ("hoja 2.csv", b"", "is empty"),
        ("hoja 2.csv", b'name,id,"notas\nANA,1,\n', "has no header that can be read"),
        (
            "hoja 2.xlsx",
            build_workbook(build_sheet_xml(["name", "id"]))[:-30],
            "has no header that can be read",
        ),
        ("hoja 2.ODS", b"PK", "cannot be read"),
        (
            "hoja 2.csv",
            saved([("name", "id"), ("ANA", "1")], "\t", "utf-16", "\r\n"),
            "is in UTF-16",
        ),
        ("hoja 2.csv", b"name,id, id\nANA,0,12345\n", "has several columns headed id"),
        (
            "hoja 2.xlsx",
            build_workbook(build_sheet_xml(["Nombre", "id", "Nombre"])),
            "has several columns headed Nombre",
        ),
    ],
    ids=[
        "empty",
        "broken header",
        "cut off",
        "other format",
        "UTF-16",
        "heading twice",
        "twice in a workbook",
    ],
)
def test_reconciliation_error_includes_file_name(spark, tmp_path, name, content, fault):
    (tmp_path / "hoja 1.csv").write_text("name,id\nANA,1\n")
    (tmp_path / name).write_bytes(content)
    with pytest.raises(FileReconciliationError, match=f"{name} {fault}"):
        returned.read_corrections(
            spark, str(tmp_path), Outputs(spark).table("quarantine")
        )


def test_dropped_line_raises_reconciliation_error(spark, tmp_path, monkeypatch):
    split_lines = csv_records._lines
    monkeypatch.setattr(
        csv_records,
        "_lines",
        lambda chunks_df: split_lines(chunks_df).filter("line NOT LIKE 'EVA%'"),
    )
    (tmp_path / "campo.csv").write_text("name,id\nANA,1\nEVA,2\n")
    with pytest.raises(
        FileReconciliationError, match="campo.csv has lines that belong to no record"
    ):
        returned.read_corrections(spark, str(tmp_path))
