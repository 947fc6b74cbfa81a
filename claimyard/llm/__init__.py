"""Operators that prepare a corpus for language model training: filtering, deduplication, scoring, tokenization, packing.

They take documents as (doc_id, text) and ignore all other columns. A doc_id is an integer that identifies a single
text, though duplicate rows are allowed. Nothing else in the library depends on this package.
"""
