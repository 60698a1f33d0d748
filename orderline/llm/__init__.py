"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns, plus ``lang``
for language-specific operators. Nothing else in the library depends on this package.
"""
