"""Preparing text, page and vector collections for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a ``run_*`` companion that reads its table from a folder given as an argument.
"""
