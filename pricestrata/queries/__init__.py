"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads the input tables in ``data_dir``. Queries that run a job use a scratch
warehouse, which lasts as long as the Spark application, and return the job's published output.
"""
