"""Queries: each a function of (spark, data_dir) that reads the tables under
``data_dir`` and returns a lazy DataFrame (or writes a table and returns it)."""
