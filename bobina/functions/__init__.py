"""Column expressions for cleaning spreadsheet cells: text keys, amounts, dates, labels, formats."""
