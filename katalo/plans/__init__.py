"""End-to-end jobs.

Each job module offers DataFrame-level functions (tables in, lazy DataFrame
out) and, for each job, a ``*_job(spark, data_dir)`` function that reads the
input tables from ``data_dir`` and returns the job's result.
"""
