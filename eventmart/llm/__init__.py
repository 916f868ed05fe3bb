"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters. ``jobs`` applies them to the tables of a delivery folder.
"""
