"""Text preparation for language model training: archiving, filtering, deduplication, mixing, packing and search.

Operators take a DataFrame of **documents** with an integer ``doc_id`` and a string ``text``. A **word** is a run
of characters other than ASCII whitespace (space and U+0009 to U+000D), and null text is treated as empty.
Operators that add columns overwrite existing columns of the same name and preserve all others.

Nothing else in the library imports this package.
"""
