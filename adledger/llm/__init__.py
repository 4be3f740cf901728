"""Operators that prepare text corpora for language-model training.

Every module holds one operator on DataFrames and, beside it, the report that
applies the operator to the tables of a folder. Nothing else in the library
imports this package.
"""
