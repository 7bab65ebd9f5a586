"""Batch jobs, grouped by subject.

Each module contains DataFrame transformations and job entry points that take a SparkSession and the
input data directory. Jobs that write output also take ``output_dir``, which defaults to a new
directory in shared storage. ``sql/`` defines the jobs' results in plain SQL.
"""
