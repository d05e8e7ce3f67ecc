"""Text normalization and string similarity."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for low, high in _WHITE_SPACE_RANGES for code in range(low, high + 1)
)


def trim(text: Column | str) -> Column:
    """Strip whitespace from both ends. Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most strings start and end with visible ASCII, and checking is much cheaper than trimming.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def upper(text: Column | str) -> Column:
    """Convert to uppercase using full Unicode rules, regardless of executor locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def clean_name(name: Column | str) -> Column:
    """Trim and uppercase a name, preserving accents and internal whitespace."""
    return upper(trim(name))


def blank_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def strip_accents(text: Column | str) -> Column:
    """Apply NFD normalization and remove combining marks."""

    # Spark has no built-in Unicode normalization.
    @F.arrow_udf(StringType())
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return F.regexp_replace(decompose(text), r"\p{M}+", "")


def fold_name(name: Column | str) -> Column:
    """Normalize a name so that comparisons ignore accents, spacing and word order."""
    return F.array_join(F.sort_array(words(strip_accents(name))), " ")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams in a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(first: Column | str, second: Column | str) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""

    def compute_similarity(sets: Column) -> Column:
        overlap = F.size(F.array_intersect(sets[0], sets[1]))
        return F.try_divide(overlap, F.size(sets[0]) + F.size(sets[1]) - overlap)

    # Bind the sets to a lambda variable so each is evaluated only once, even inside a filter.
    return F.transform(F.array(F.array(first, second)), compute_similarity)[0]


def within_edit_distance(
    first: Column | str, second: Column | str, max_dist: int
) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_dist``."""
    return F.levenshtein(first, second, max_dist) >= 0


def common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    matches = F.zip_with(
        _split_characters(first), _split_characters(second), Column.eqNullSafe
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)
