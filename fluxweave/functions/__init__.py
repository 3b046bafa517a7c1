"""Column expressions for dates, meteorology, labels and deterministic random draws."""
