"""Column expressions: dates, text casing and business rules."""
