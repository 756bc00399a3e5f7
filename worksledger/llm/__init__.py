"""Operators that prepare a text corpus for language model training.

A documents DataFrame has ``doc_id`` and ``text`` columns. Each operator selects the columns it needs,
so additional columns may have any name. IDs may be null or duplicated: rows with the same ID and
text are treated as the same document and get the same result.

Nothing else in the library imports this package.
"""
