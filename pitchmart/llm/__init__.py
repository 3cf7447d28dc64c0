"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Other columns are never read, regardless of name: reports drop
them, and filters pass them through unchanged. Null text is treated as empty, and empty input produces an empty result.
Nothing else in the library depends on this package.
"""
