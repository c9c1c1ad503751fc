"""Jobs over a folder of source tables: each function takes (spark, folder) and returns a DataFrame."""
