"""Table loading, file catalogs, lot master, workbook and CSV decoding."""
