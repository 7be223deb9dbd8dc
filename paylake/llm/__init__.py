"""Preparing text, pages and vectors for training language models.

Each module holds one operator (DataFrame in, DataFrame out) and the small jobs that apply it to a
folder of tables.  Nothing else in the library imports this package.
"""
