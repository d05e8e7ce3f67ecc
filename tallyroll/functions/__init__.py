"""Column expressions for names, IDs, numbers and timestamps."""
