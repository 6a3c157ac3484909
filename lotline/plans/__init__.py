"""The ingestion jobs, each composed from operators in a fixed order.

Every job exposes a DataFrame-level function and an entry point taking
``(spark, base_dir)`` that reads the tables below ``base_dir``.
"""
