"""Column expressions for amounts, dates, names, cells and paths. They take column names."""
