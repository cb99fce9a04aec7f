"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. A job that writes tables
also takes ``work_dir``, the directory shared by the jobs of one study. If it is omitted, the job
uses a new directory under ``spark.checkpoint.dir`` and runs its upstream dependencies first.
"""
