"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame transformation, and `queries` applies them to a folder of
tables. Nothing else in the library depends on this package.
"""
