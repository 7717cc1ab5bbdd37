"""Spark jobs that load, clean, store and analyse flight-stage filings.

A *stage* is one take-off and landing, filed by an airline with an aviation authority. Functions take
and return DataFrames and run in the caller's session. The ``queries`` module of each package provides
entry points with the signature ``(spark, data_dir)`` that read from a directory of Parquet tables.
"""
