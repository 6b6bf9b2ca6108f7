"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns); ``jobs`` applies them to the landed tables.
Nothing outside this package imports it.
"""
