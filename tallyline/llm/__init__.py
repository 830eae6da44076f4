"""Operators for preparing text corpora: deduplication, cleaning, tokens and packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame.  Nothing outside this package
imports it.
"""
