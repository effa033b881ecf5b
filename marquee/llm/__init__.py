"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies each of them to whole tables. Nothing else in the library
imports this package.
"""
