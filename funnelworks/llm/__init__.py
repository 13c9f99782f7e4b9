"""Corpus preparation for language-model training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``. Each
operator documents how it handles nulls, empty and very long texts, ties, duplicate rows, empty input
and extra columns. Nothing else in the library imports this package.
"""
