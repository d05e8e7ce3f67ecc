"""Readers for rosters and returned review sheets, as Parquet, CSV or workbooks."""
