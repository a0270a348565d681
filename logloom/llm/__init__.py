"""Operators that prepare text for training language models: scoring, filtering, deduplication,
decontamination, mixing and chat formatting.

Nothing else in the library imports this package.
"""
