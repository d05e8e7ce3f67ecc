"""Operators that turn a corpus of documents into training data for language models.

A corpus is a table with columns ``doc_id`` (long) and ``text`` (string); some operators also read ``source``.
All operators treat null text as an empty string, process each text in full, and return an empty result
for empty input. Extra columns may have any name: operators that filter rows pass them through unchanged,
and operators that add columns overwrite any with the same name. Each operator documents how it handles
null or duplicate ``doc_id`` values.
"""
