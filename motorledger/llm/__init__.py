"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame; the functions of
(spark, tables_dir) beside them apply an operator to a whole stored table.
"""
