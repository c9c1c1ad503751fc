"""Table readers, the workbook decoder and report exports."""
