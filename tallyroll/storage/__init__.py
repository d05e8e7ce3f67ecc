"""Storage layer for job outputs and intermediate tables."""
