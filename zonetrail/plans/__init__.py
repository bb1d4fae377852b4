"""Batch jobs, grouped by subject area.

Each job is a function that transforms DataFrames into a DataFrame, or takes paths if it writes
output. Its ``query_<name>(spark, data_dir)`` entry point runs it on a directory of the standard
tables and directs any writes to scratch storage.
"""
