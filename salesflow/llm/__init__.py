"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables.
"""
