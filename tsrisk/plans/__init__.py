"""Batch jobs.

Each job takes a Spark session and a data directory and returns a DataFrame. Any output is written under `out_dir`,
or to a new directory inside `spark.checkpoint.dir` if `out_dir` is not given.
"""
