"""Operators that turn a text corpus into training data for language models.

They share these conventions:

- A document table has an integer `doc_id` and a string `text`. Null text is treated as an empty string.
- Rows with the same `doc_id` and `text` are one document: it counts once in corpus statistics, and every duplicate row
  gets the same result. A null id is treated as a regular id.
- An operator that returns its input preserves all other columns, but overwrites any named like an output column.
- Empty input produces empty output with the usual schema.
"""
