"""Preparing text corpora for training language models.

Each module holds one operator (a DataFrame -> DataFrame function with its
own parameters) and the query that applies it to landed tables.  Operators
read only the columns they are given, so other columns of the input never
clash with their working columns.
"""
