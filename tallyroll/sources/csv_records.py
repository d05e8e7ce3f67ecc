"""Parse CSV files into records, isolating malformed records so that no other record is corrupted or lost.

A parser that trusts every opening quote reads everything after an unclosed one as a single field. Here each
line is classified independently, both as the start of a record and as the continuation of a quoted field. Window
functions over each file then merge only lines whose quotes close where RFC 4180 allows, before a separator or a
line ending. A line with an unmatched quote is a malformed record, and parsing resumes on the next line.
Fully compliant files are parsed exactly as RFC 4180 specifies. Two stray quotes can be mistaken for a quoted
field, so lines within a record that would also be valid standalone records are counted.

Any mix of LF, CR and CRLF line endings is supported. All parsing runs on the executors using built-in functions.
The lines of each file are shuffled to one task, which can spill to disk; spreadsheet exports have at most
about a million rows.
"""

from codecs import BOM_UTF16_BE, BOM_UTF16_LE
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.text import WHITE_SPACE
from tallyroll.operators.sizing import scanned_bytes
from tallyroll.sources import grids
from tallyroll.sources.csv_text import cell_of
from tallyroll.sources.dataset import read_files_recursively

EXTENSIONS = "csv tsv"

# Candidate separators. If several match the same number of headings, the first takes precedence.
_SEPARATORS = ",;\t"

# Rejection reasons for malformed records.
UNCLOSED_QUOTE = "unclosed_quote"
STRAY_QUOTE = "stray_quote"
FIELD_COUNT = "field_count"

# Detected by its byte order mark. This encoding cannot be split into lines at the byte level.
UTF_16 = "UTF-16"

# A file is split on CR instead of LF if most of its content is in LF-delimited chunks over this many bytes.
_LONGEST_PIECE = 2**20

# Number of header bytes sampled to detect the separator.
_HEADER_BYTES = 2**16

# Spark decodes ISO-8859-1 but not Windows-1252, which differs from it only in these bytes.
_DIFFERING_BYTES = bytes(range(0x80, 0xA0))

_LINE_END = r"\r\n?|\n"

# In these patterns a comma is a placeholder for the file's separator. Possessive quantifiers avoid stack overflows.
_INSIDE = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE}"|[^,"]*+)'
_UP_TO_OPEN_FIELD = rf'(?:{_FIELD},)*+"{_INSIDE}'
_CLOSING = rf'{_INSIDE}"(?:,{_FIELD})*+'
_REOPENING = rf'{_INSIDE}",{_UP_TO_OPEN_FIELD}'

# Within a single line, a quote in the middle of an unquoted field is treated as a literal character.
_TYPED_FIELD = rf'(?:"{_INSIDE}"|(?!")[^,]*+)'
_RECORD = rf"{_TYPED_FIELD}(?:,{_TYPED_FIELD})*+"


def read_records(
    spark: SparkSession, folder: str, wanted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Recursively read the .csv and .tsv files in ``folder`` into a grid, assigning every line to exactly one row.

    Each row has its ``file`` and that file's ``separator``, ``encoding`` and ``lines_read``, its starting
    ``line_no``, and a ``lines`` count that includes trailing empty lines. Valid records populate the ``wanted``
    columns, each from the first of its candidate headings present in the file. Malformed records have a
    rejection ``reason`` and their raw text in ``record``.
    ``enclosed`` counts the row's continuation lines that look like standalone records.
    """
    pieces = _pieces(spark, folder)
    dialects = _detect_file_dialects(
        pieces, [heading for headings in wanted.values() for heading in headings]
    )
    return _parse_cells(
        _group_lines_into_records(
            _with_row_numbers(_lines(pieces.join(dialects, "file")))
        ),
        wanted,
    )


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Split files after each LF, or after each CR for large files with few or no LFs. All bytes are preserved."""
    file_path = F.col("_metadata.file_path")
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")

    def read_pieces(line_sep: str, file_filter: Column) -> DataFrame:
        text = read_files_recursively(
            spark, folder, EXTENSIONS, "text", lineSep=line_sep
        ).filter(file_filter)
        return text.select(
            file_path.alias("file"),
            position,
            F.concat("value", F.lit(line_sep)).alias("piece"),
        )

    if not (without_lf := _find_files_without_lf(spark, folder)):
        return read_pieces("\n", F.lit(True))
    return read_pieces("\n", ~file_path.isin(without_lf)).union(
        read_pieces("\r", file_path.isin(without_lf))
    )


def _find_files_without_lf(spark: SparkSession, folder: str) -> list[str]:
    """Find files that lose most of their bytes when read with an LF-delimited reader that skips oversized lines."""
    options = {
        "lineSep": "\n",
        "mapreduce.input.linerecordreader.line.maxlength": str(_LONGEST_PIECE),
    }
    short_lines = read_files_recursively(spark, folder, EXTENSIONS, "text", **options)
    file_path = F.col("_metadata.file_path")
    if scanned_bytes(short_lines) <= _LONGEST_PIECE:
        return []
    doubled_line_sizes = short_lines.select(
        file_path, (2 * (F.octet_length("value") + 1)).alias("balance")
    )
    negated_file_sizes = read_files_recursively(spark, folder, EXTENSIONS).select(
        file_path, -F.col("length")
    )
    balances = (
        doubled_line_sizes.union(negated_file_sizes)
        .groupBy("file_path")
        .agg(F.sum("balance").alias("balance"))
    )
    return [row.file_path for row in balances.filter("balance < 0").collect()]


def _detect_file_dialects(pieces: DataFrame, headings: list[str]) -> DataFrame:
    """Return each file's encoding, line count and the separator that matches the most ``headings``."""
    piece = F.col("piece")
    prefix = F.substring(piece.cast("binary"), 1, _HEADER_BYTES)
    is_empty = piece.isin("\n", "\r", "\r\n", "\n\r")
    file_stats = pieces.groupBy("file").agg(
        F.when(F.bool_and(F.is_valid_utf8(piece)), "UTF-8")
        .otherwise("Windows-1252")
        .alias("encoding"),
        F.sum(F.regexp_count(piece, F.lit(_LINE_END))).alias("lines_read"),
        F.min_by(prefix, F.when(~is_empty, F.col("place"))).alias("start"),
    )

    def count_heading_matches(separator: str) -> Column:
        fields = F.split(
            F.regexp_extract(F.decode("start", "ISO-8859-1"), r"[^\r\n]+", 0), separator
        )
        return F.size(
            F.filter(
                fields,
                lambda field: F.btrim(field, F.lit(f'"{WHITE_SPACE}')).isin(headings),
            )
        )

    counts = F.array(*map(count_heading_matches, _SEPARATORS))
    separator = F.substring(
        F.lit(_SEPARATORS), F.array_position(counts, F.array_max(counts)).cast("int"), 1
    )
    is_utf_16 = F.substring("start", 1, 2).isin(BOM_UTF16_LE, BOM_UTF16_BE)
    return file_stats.withColumns(
        {
            "separator": F.coalesce(separator, F.lit(_SEPARATORS[0])),
            "encoding": F.when(is_utf_16, UTF_16).otherwise(F.col("encoding")),
        }
    ).drop("start")


def _lines(pieces: DataFrame) -> DataFrame:
    """Decode ``pieces`` into lines, keeping line endings, and flag each line's possible quote state transitions."""
    latin1_chars = _DIFFERING_BYTES.decode("latin-1")
    cp1252_chars = _DIFFERING_BYTES.decode("cp1252", "replace")
    cp1252_text = F.translate(
        F.decode(F.col("piece").cast("binary"), "ISO-8859-1"),
        latin1_chars,
        cp1252_chars,
    )
    text = F.when(F.col("encoding") == "UTF-8", F.col("piece")).otherwise(cp1252_text)
    exploded = F.posexplode(
        F.regexp_extract_all(text, F.lit(rf"[^\r\n]*+(?:{_LINE_END})"), 0)
    ).alias("within", "line")
    stripped_line = _strip_line_ending(F.col("line"))
    return (
        pieces.select("*", exploded)
        .drop("piece")
        .withColumns(
            {
                "is_empty": stripped_line == "",
                "opens": _matches_pattern(
                    stripped_line, _UP_TO_OPEN_FIELD, if_no_quote=False
                ),
                "closes": _matches_pattern(stripped_line, _CLOSING, if_no_quote=False),
                "reopens": _matches_pattern(
                    stripped_line, _REOPENING, if_no_quote=False
                ),
                "stays_inside": _matches_pattern(
                    stripped_line, _INSIDE, if_no_quote=True
                ),
                "stands_alone": _matches_pattern(
                    stripped_line, _RECORD, if_no_quote=True
                ),
            }
        )
    )


def _with_row_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and the ``row_no`` of the record each line belongs to. The header is row 0.

    A *boundary* is a line that cannot both start and end inside a quoted field. An opening line is *linked* to
    the next boundary if that boundary closes the field. Some lines can either open or close a field, so links may
    form chains. Lines are paired from the end of each chain, so only the first line can be left unpaired, and
    only if its quote really is unclosed.
    """
    forward = Window.partitionBy("file").orderBy("place", "within")
    backward = Window.partitionBy("file").orderBy(F.desc("place"), F.desc("within"))

    def last_value(value: Column, condition: Column, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(F.when(condition, value), ignorenulls=True).over(preceding_rows)

    def last_flag(flag: Column, condition: Column, window: Window) -> Column:
        return F.coalesce(last_value(flag, condition, window), F.lit(False))

    opens = F.col("opens")
    stays_inside = F.col("stays_inside")
    is_linked = F.col("is_linked")
    is_boundary = ~stays_inside & ~F.col("reopens")
    # These lines are only valid in the middle of a record, so they stay with that record even if it is malformed.
    is_middle = F.col("reopens") & ~F.col("stands_alone")
    can_close = F.col("closes") & ~(opens & F.col("middle_follows"))
    links_to_chain_end = F.col("stops_left") - last_value(
        F.col("stops_left"), is_boundary & ~is_linked, backward
    )
    is_continuation = last_flag(F.col("is_paired"), is_boundary, forward) | (
        last_flag(opens & ~F.col("is_paired"), is_boundary, forward)
        & (is_middle | stays_inside & F.col("middle_follows"))
    )
    is_record_start = ~F.col("continues") & ~F.col("is_empty")
    return (
        lines.withColumns(
            {
                "middle_follows": last_flag(is_middle, ~stays_inside, backward),
                "stops_left": F.count_if(is_boundary).over(backward),
            }
        )
        .withColumn("is_linked", opens & last_flag(can_close, is_boundary, backward))
        .withColumn("is_paired", is_linked & (links_to_chain_end % 2 == 1))
        .withColumns(
            {"continues": is_continuation, "line_no": F.count("*").over(forward)}
        )
        .withColumn(
            "row_no",
            F.greatest(F.count_if(is_record_start).over(forward) - 1, F.lit(0)),
        )
    )


def _group_lines_into_records(lines: DataFrame) -> DataFrame:
    is_record_line = F.col("continues") | ~F.col("is_empty")
    record_lines = F.sort_array(
        F.collect_list(F.when(is_record_line, F.struct("line_no", "line")))
    )
    return lines.groupBy("file", "row_no", "separator", "encoding", "lines_read").agg(
        F.min(F.when(is_record_line, F.col("line_no"))).alias("line_no"),
        F.count("*").alias("lines"),
        _strip_line_ending(F.array_join(record_lines["line"], "")).alias("record"),
    )


def _parse_cells(records: DataFrame, wanted: Mapping[str, Sequence[str]]) -> DataFrame:
    record = F.col("record")
    layout = F.col("layout")
    reason = F.col("reason")

    def split_fields(separator: str) -> Column:
        pattern = f",({_TYPED_FIELD})".replace(",", separator)
        quote_aware_fields = F.regexp_extract_all(
            F.concat(F.lit(separator), record), F.lit(pattern), 1
        )
        return F.when(record.contains('"'), quote_aware_fields).otherwise(
            F.split(record, separator)
        )

    positions = (
        grids.position_of(*headings).cast("int").alias(column)
        for column, headings in wanted.items()
    )
    header_layout = F.when(
        grids.is_header(), F.struct(F.size("fields").alias("_width"), *positions)
    )
    rejection_reason = (
        F.when(
            _matches_pattern(record, _UP_TO_OPEN_FIELD, if_no_quote=False),
            UNCLOSED_QUOTE,
        )
        .when(~_matches_pattern(record, _RECORD, if_no_quote=True), STRAY_QUOTE)
        .when(F.size("fields") != layout["_width"], FIELD_COUNT)
    )
    is_valid = ~grids.is_header() & reason.isNull()
    return (
        records.withColumn("fields", _by_separator(split_fields))
        .withColumn(
            "headings", F.when(grids.is_header(), F.transform("fields", cell_of))
        )
        .withColumn(
            "layout",
            F.first(header_layout).over(Window.partitionBy("file").orderBy("row_no")),
        )
        .withColumns(
            {
                "reason": rejection_reason,
                "enclosed": _count_enclosed_lines(record, layout["_width"]),
            }
        )
        .withColumns(
            {
                column: F.when(is_valid, F.try_element_at("fields", layout[column]))
                for column in wanted
            }
        )
        .withColumns({column: cell_of(F.col(column)) for column in wanted})
        .withColumn("record", F.when(reason.isNotNull(), record))
        .drop("fields", "layout")
    )


def _count_enclosed_lines(record: Column, width: Column) -> Column:
    """Count continuation lines with ``width`` fields; 0 if any line has fewer, which suggests a multiline field."""
    lines = F.array_remove(F.split(record, _LINE_END), "")
    widths = F.transform(
        lines,
        lambda line: F.length(line) - F.length(F.replace(line, F.col("separator"))) + 1,
    )
    match_count = F.size(
        F.filter(widths, lambda line_width, index: (index > 0) & (line_width == width))
    )
    return (
        F.when(
            (F.col("lines") > 1) & (width > 1) & (F.array_min(widths) >= width),
            match_count,
        )
        .otherwise(0)
        .cast("long")
    )


def _by_separator(build_expr: Callable[[str], Column]) -> Column:
    """Build one branch per separator, because Spark only compiles a regex once if it is a constant."""
    return F.coalesce(
        *(
            F.when(F.col("separator") == separator, build_expr(separator))
            for separator in _SEPARATORS
        )
    )


def _matches_pattern(text: Column, pattern: str, if_no_quote: bool) -> Column:
    is_match = _by_separator(
        lambda separator: text.rlike(rf"\A{pattern.replace(',', separator)}\z")
    )
    return F.when(text.contains('"'), is_match).otherwise(if_no_quote)


def _strip_line_ending(text: Column) -> Column:
    return F.rtrim(text, F.lit("\r\n"))
