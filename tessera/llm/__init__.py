"""Preparation of language-model training data: quality, safety, duplicates, mixing.

Every operator takes and returns DataFrames and works on whole texts. Nothing
else in the library imports this package.
"""
