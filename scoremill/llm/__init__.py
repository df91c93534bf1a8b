"""Operators that prepare a text corpus for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""
