"""Jobs and queries over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame."""
