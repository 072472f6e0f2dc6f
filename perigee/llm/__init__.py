"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame. Where an operator
returns the columns of its input with results added, an input column that
bears the name of a result is replaced by it.
"""
