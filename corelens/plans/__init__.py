"""Named jobs over a folder of tables: each takes (spark, base_dir)."""
