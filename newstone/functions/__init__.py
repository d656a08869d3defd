"""Column expressions for parsing and deriving article fields."""
