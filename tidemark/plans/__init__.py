"""Whole jobs over a folder of raw tables.

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame;
each ``run_*`` function also writes the job's outputs.
"""
