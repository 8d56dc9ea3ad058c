"""Runnable jobs: each takes a session and the folder holding the network's tables.

A job reads the tables it needs from ``data_dir``, applies the library's operators and
returns the result as a DataFrame (jobs that write also read their output back).
Parameters have defaults so that every job runs as ``job(spark, data_dir)``.
"""
