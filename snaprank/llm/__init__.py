"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface (DataFrames and parameters) and a
job function taking `(spark, base_dir)` that applies it to the tables below `base_dir`.
"""
