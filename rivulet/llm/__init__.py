"""Operators for preparing language-model training data.

Each module holds one operator: a function on DataFrames with its own
parameters, and beside it a function ``(spark, root)`` that runs it over the
tables below ``root``.
"""
