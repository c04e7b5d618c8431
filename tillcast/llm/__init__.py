"""Text preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Documents are DataFrames with ``doc_id`` (long) and ``text`` (string). Unless documented otherwise,
operators return one row per input row and treat null text as empty. Other columns pass through,
but an output column overwrites any input column with the same name.

Nothing else in the library imports this package.
"""
