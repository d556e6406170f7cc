"""Streaming jobs whose results are independent of micro-batch boundaries and restarts.

Each job is a class that runs on any stream with the required schema. A companion function taking
``(spark, data_dir)`` runs the job over a table in the data directory and returns its output. Calling it
again with the same ``output`` resumes the job.
"""
