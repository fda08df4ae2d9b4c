"""Operators that turn crawled documents into training data for language models.

A documents table has an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Other columns are never read, so their names cannot collide with output columns. The ``drop_*``
  functions pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
