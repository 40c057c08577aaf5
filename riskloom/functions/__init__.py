"""Column expressions. A `str` argument is a column name or a SQL expression."""
