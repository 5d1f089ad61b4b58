"""Operators that turn a text corpus into training data for language models.

They read ``doc_id`` and ``text`` from a documents table, or ``vec_id`` and ``embedding`` from an
embeddings table, and ignore all other columns regardless of name. ``queries`` applies each
operator to the tables in a data directory.
"""
