"""Event-time expressions for roster entries. Roster timestamps are timezone-naive and remain so here."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_time() -> Column:
    """Return the entry's ``recorded_at`` timestamp, falling back to ``received_at``."""
    return F.coalesce("recorded_at", "received_at")


def entry_month() -> Column:
    """Return the first day of the entry's month."""
    return F.trunc(entry_time().cast("date"), "month")


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours since the Unix epoch, for time bucketing."""
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)
