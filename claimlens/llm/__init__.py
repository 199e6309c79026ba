"""Operators that prepare text corpora for training language models.

Every module takes DataFrames and returns DataFrames; the functions named after
a whole task and taking ``(spark, data_dir)`` apply an operator to the tables of
a data folder. Nothing outside this package imports it.
"""
