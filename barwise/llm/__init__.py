"""Operators that prepare document collections for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds the ready-made jobs
that read a data folder. Nothing outside this package imports it.
"""
