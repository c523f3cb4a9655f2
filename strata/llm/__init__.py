"""Operators for preparing language-model training data on Spark.

Each module holds one operator over DataFrames and, last, the job that applies
it to a folder of tables.  Nothing outside this package depends on it.
"""
