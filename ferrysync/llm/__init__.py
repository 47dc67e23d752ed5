"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a function over DataFrames, and the small
job that applies it to a folder of tables. Nothing outside this package
imports it.
"""
