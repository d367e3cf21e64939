"""Column expressions for text, dates, ages and measures."""
