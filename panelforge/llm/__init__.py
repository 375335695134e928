"""Operators for preparing language-model training data at scale.

Each module holds one operator as functions from DataFrame to DataFrame, plus a thin
``(spark, root)`` query that applies it to the tables in the folder ``root``.
"""
