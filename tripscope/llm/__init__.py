"""Operators that turn raw text collections into language-model training data.

Each module holds one operator: a function over DataFrames with its own general
interface, and a job ``(spark, data_dir)`` that applies it to a stored table.
Nothing else in the library imports this package.
"""
