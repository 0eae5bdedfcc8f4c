"""Operators that turn a raw text corpus into training data for language models.

A *document* is a row with ``doc_id`` and ``text`` columns; null text is treated as empty. Each operator reads only the
columns it specifies, so additional columns can have any name. Nothing else in the library depends on this package.
"""
