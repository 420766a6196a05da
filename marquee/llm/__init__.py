"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A document is a row with an integer ``doc_id`` and a ``text``
column. Null text is treated as an empty string, and empty input produces empty output. Operators
that add columns overwrite existing columns with the same name and preserve all others.
"""
