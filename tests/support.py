"""Helpers for building inputs and comparing results."""

import csv
import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "text": pa.string(),
    "int": pa.int64(),
    "real": pa.float64(),
    "flag": pa.bool_(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "bytes": pa.binary(),
}
TABLE_COLUMNS = {
    "roster_rows": (
        "row_ord:int source:text source_ord:int name:text id:text birth_date:date sex:text "
        "town:text phone:text notes:text recorded_at:time received_at:time"
    ),
    "programs": "file_name:text source:text source_ord:int title:text",
    "roster_workbooks": "file_id:int folder:text file_name:text modified_at:time content:bytes",
    "roster_exports": "file_id:int source:text received_at:time content:text",
    "school_roster": "row_ord:int nombre:text identificacion:text edad:real sede:text",
    "clinic_roster": "row_ord:int nombre:text identificacion:real edad:text fecha:time",
    "canteen_roster": (
        "row_ord:int nombre:text identificacion:text fuente_datos:text sede:text asistio:flag"
    ),
    "alert_decisions": (
        "decision_row:int decided_at:time id_1:text id_2:text alert_type:text decision:text "
        "correct_id:text comments:text"
    ),
    "id_corrections": "name:text source:text id:text submitted_at:time",
    "roster_edits": (
        "edit_id:int edited_at:time row_ord:int source:text source_ord:int name:text id:text "
        "is_deleted:flag"
    ),
    "match_labels": "pair_id:int row_ord_1:int row_ord_2:int same_person:flag",
    "shared_id_owners": "decision_row:int name:text",
}


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split(":") for column in TABLE_COLUMNS[table_name].split())
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for table in TABLE_COLUMNS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def roster_rows(*entries: tuple) -> list[dict]:
    """Build roster rows from tuples of program number, name, ID and an optional dict of extra columns."""
    return [
        {
            "row_ord": row_ord,
            "source": f"Base {program}",
            "source_ord": program,
            "name": name,
            "id": identifier,
            "received_at": NOON,
            **dict(*extra_columns),
        }
        for row_ord, (program, name, identifier, *extra_columns) in enumerate(
            entries, start=1
        )
    ]


def make_decision_rows(*decisions: tuple) -> list[dict]:
    """Build decision rows from tuples of two IDs, a decision and, optionally, the correct ID and comments."""
    columns = ("id_1", "id_2", "decision", "correct_id", "comments")
    return [
        {"decision_row": row_number, "decided_at": NOON, **dict(zip(columns, decision))}
        for row_number, decision in enumerate(decisions, start=1)
    ]


def make_correction_rows(*corrections: tuple) -> list[dict]:
    """Build correction rows from tuples of name, program label and ID."""
    return [
        {"name": name, "source": source, "id": identifier, "submitted_at": NOON}
        for name, source, identifier in corrections
    ]


def create_table_df(spark, table_name: str, table_rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, table_rows))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(records: Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 12 decimal places."""
    return Counter(
        tuple(round(value, 12) if isinstance(value, float) else value for value in row)
        for row in records
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def list_sheet_files(sheet) -> list[Path]:
    return sorted(Path(sheet.latest_folder().removeprefix("file:")).glob("*.csv"))


def read_sheet_records(sheet) -> list[dict]:
    """Read a sheet's CSV rows as dicts keyed by header, as a spreadsheet application would show them."""
    buffers = (
        io.StringIO(file.read_bytes().decode("utf-8-sig"), newline="")
        for file in list_sheet_files(sheet)
    )
    return [record for buffer in buffers for record in csv.DictReader(buffer)]


@contextmanager
def spark_working_in(spark, folder: Path):
    """Temporarily resolve Spark's relative paths against ``folder``. Python workers are unaffected."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    filesystem = hadoop_fs.FileSystem.get(spark._jsc.hadoopConfiguration())
    original_dir = filesystem.getWorkingDirectory()
    filesystem.setWorkingDirectory(hadoop_fs.Path(str(folder)))
    try:
        yield
    finally:
        filesystem.setWorkingDirectory(original_dir)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_efficient_plan(df: DataFrame) -> str:
    """Return the physical plan, asserting it has no cross joins, nested loop joins or row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
        if node in plan
    ]
    return plan


def run_selected_cases(
    request, test_name: str, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Run a test's selected cases concurrently and return futures keyed by the ``name`` parameter.

    Query planning dominates the runtime on small tables, so this is much faster than running serially.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_case, name) for name in names}


def levenshtein(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right, start=1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def roc_area(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one."""
    labeled_scores = list(labeled_scores)
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def build_sheet_xml(*table_rows: Iterable) -> str:
    """Serialize rows of strings, numbers and None values to worksheet XML."""

    def build_cell_xml(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(
        f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in table_rows
    )


def build_workbook(*worksheets: str, shared: str = "", styles: str = "") -> bytes:
    """Build an .xlsx file from worksheet XML, numbering the sheet files in reverse tab order."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{index}" Type="{office_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{relationships}</Relationships>'

    paths = [
        f"xl/worksheets/sheet{len(worksheets) - index}.xml"
        for index in range(len(worksheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="T{index}" r:id="r{index}"/>' for index in range(len(worksheets))
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{main_ns}" xmlns:r="{office_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *(("worksheet", f"/{path}") for path in paths),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{main_ns}">{styles}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared}</sst>',
    }
    for path, worksheet in zip(paths, worksheets):
        parts[path] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{worksheet}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for path, part in parts.items():
            package.writestr(zipfile.ZipInfo(path), part)
    return buffer.getvalue()
