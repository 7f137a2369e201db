"""Preparation of text and embedding corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` binds them to the
stored tables.  Nothing else in the library depends on this subpackage.
"""
