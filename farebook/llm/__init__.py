"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Reporting operators read only those
two columns. Operators that filter or edit documents preserve all other columns, regardless of name.
"""
