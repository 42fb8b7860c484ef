"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- A document table has an integer ``doc_id`` and a string ``text``. Other columns, regardless of
  name, are ignored by reporting operators and passed through unchanged by filtering operators.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Rows with the same ``doc_id`` and ``text`` are duplicates of one document and get the same result.
  Rows that share only a ``doc_id`` are different documents.
- Empty input produces an empty result with the usual schema.
"""
