"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator: a function of DataFrames with its own
parameters. ``queries`` applies them to the corpus tables with production
settings.
"""
