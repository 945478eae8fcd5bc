"""Runnable jobs. Each takes a SparkSession and a source directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`. If it is omitted, they write to a new scratch
directory as a trial run. Jobs are idempotent: rerunning on the same output adds no duplicates.
"""
