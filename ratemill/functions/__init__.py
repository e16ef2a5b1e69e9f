"""Column expressions: exact decimal arithmetic, dates, quote parsing, returns and rolling statistics."""
