"""Structured Streaming jobs that read Parquet files from landing directories.

Each `start_*` function starts a query that processes all available files and stops, or keeps
running if given a trigger interval. Restarting with the same output directory resumes from the
checkpoint without losing or duplicating input. No job sets a watermark, so late rows are kept.

Functions that take `(spark, data_dir)` backfill a job from a stored table and return its result.
"""
