"""Operators that turn a web-scale text corpus into training data for language models.

They work on tables with a ``doc_id`` and a ``text`` column. The rest of the library does not
depend on this package.
"""
