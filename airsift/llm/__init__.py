"""Preparing text corpora for language-model training.

Operators take DataFrames with columns named by arguments and return DataFrames; extra
columns of the input are ignored unless an operator says that it keeps them. ``jobs``
runs each one over a folder of tables.
"""
