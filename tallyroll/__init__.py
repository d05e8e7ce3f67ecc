"""Count unique people in messy program rosters and estimate the reliability of the count."""

__version__ = "0.1.0"
