"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and ignore all other columns, regardless
of name. Null text is treated as empty. IDs may be null or duplicated; each input row still produces one output row,
and an empty input produces an empty result.
"""
