"""Predefined queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

The input directory is never modified. Queries that write use a new directory under spark.checkpoint.dir;
to write to your own lake, call the corresponding job in `feedloom.jobs` or `feedloom.streaming`.
"""
