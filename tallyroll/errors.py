"""Exceptions for expected job failures."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class RosterError(Exception):
    """Base class for input or output problems that require manual intervention."""


class MissingInputError(RosterError):
    """An expected table, directory or workbook does not exist."""


class MissingColumnError(RosterError):
    """An input is missing a required column."""


class MalformedRecordError(RosterError):
    """A record in a returned file has invalid quoting or a field count that differs from the header."""


class FileReconciliationError(RosterError):
    """The records in a returned file could not all be verified as either loaded or quarantined."""


class ReviewFilesExistError(RosterError):
    """A review queue has already been exported and may contain reviewer edits."""


class ConflictingRulesError(RosterError):
    """The review sheets map the same ID or name to conflicting replacements."""


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnError`` naming ``label`` and the missing columns."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{label} has no column {', '.join(map(repr, missing))}"
        )
    return df
