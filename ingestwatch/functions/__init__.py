"""Column expressions: time rules, identifiers, severity levels and casts."""
