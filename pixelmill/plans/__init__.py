"""Batch jobs.

Functions that take `(spark, data_dir)` are job entry points. They run with default settings on the
tables of a data directory and write any output to a new folder under the cluster's shared folder.
The other functions accept caller-supplied DataFrames, paths and settings.
"""
