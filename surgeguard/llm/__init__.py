"""Operators for preparing language-model training data on Spark.

Every module holds one operator with a general interface (DataFrames in and
out, column names and parameters as arguments) and a thin query of
``(spark, data_dir)`` that applies it to a whole table.
"""
