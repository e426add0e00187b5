"""Operators that turn a raw text corpus into training data for a language model.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Extra columns are ignored, regardless of their names. Functions that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
