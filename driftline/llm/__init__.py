"""Operators that turn raw pages and documents into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns; see :mod:`driftline.llm.documents` for
their shared conventions. Nothing else in the library depends on this package.
"""
