"""Operators that turn a table of documents into training data for language models.

The rest of the library does not depend on this package. Its operators read the columns ``doc_id`` (bigint) and
``text``, plus any others they specify. Null text is treated as an empty string, documents are always processed in
full, and other columns may have any name. Each document is processed by a single task, whose memory usage grows
with the document's length.
"""
