"""Column expressions for parsing URLs. All parts are empty for a null URL or one without ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)(.*+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return lower_ascii(_extract_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_part(url, 2)


def extract_tokens(url: Column) -> Column:
    """Extract the distinct runs of letters, each prefixed with its URL part, e.g. ``host:blog`` or ``path:en``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        words = F.regexp_extract_all(
            lower_ascii(_extract_part(url, group)), F.lit(r"\p{L}++"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def url_key() -> Column:
    """Hash ``url`` to a fixed-size surrogate key, which token rows carry instead of the full URL."""
    return F.unhex(F.left(F.sha2(F.coalesce("url", F.lit("")), 256), F.lit(32))).alias(
        "url_key"
    )


def _extract_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
