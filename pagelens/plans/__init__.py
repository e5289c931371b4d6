"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables as ``<name>.parquet``. Parameters have the production defaults and can
be passed as keyword arguments.
"""
