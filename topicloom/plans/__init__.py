"""End-to-end jobs over the tables in a data directory.

Each job takes a SparkSession and an input location and returns a DataFrame. Settings are passed as keyword
arguments. Output is written under ``output_dir``, which defaults to a new directory next to the session's
checkpoints. The ``*_sql`` modules provide equivalent DuckDB queries to verify the results independently.
"""
