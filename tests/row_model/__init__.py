"""Slow, row-by-row Python reference implementation of the business rules. It shares no code with the library.

Tests compare the Spark jobs with this implementation on full datasets.
"""
