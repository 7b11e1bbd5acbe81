"""Column expressions: text, dates, grades, headers, links and JSON."""
