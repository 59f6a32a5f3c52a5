"""Column expressions for money, dates, text, row comparisons and CSV parsing."""
