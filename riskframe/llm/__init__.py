"""Prepare text for language model training: extract, filter, deduplicate and tokenize it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and empty input returns an empty result with the usual schema;
- each input row produces one output row, including duplicates and rows with a null id;
- other columns are ignored, so they cannot cause name collisions;
- texts are not chunked, so a task's memory usage is proportional to its longest text.

Nothing else in ``riskframe`` depends on this package.
"""
