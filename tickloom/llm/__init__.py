"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns and process each text
without truncation. Nothing else in tickloom imports this package.
"""
