"""Operators that prepare text corpora for training language models.

Every operator is a function of DataFrames and works on any table with the
columns it names; ``jobs`` applies them to a data folder.
"""
