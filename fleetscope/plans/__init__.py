"""Runnable jobs: each takes a session and the folder holding the input tables, and returns the
job's result as a DataFrame. Jobs that store tables write them under the shared folder named by
``spark.checkpoint.dir`` and return what was stored."""
