"""Text preprocessing for language model training: filtering, deduplication, mixing and formatting.

Document operators read the ``doc_id`` and ``text`` columns. Operators that annotate their input preserve
all other columns, regardless of name, and overwrite only their documented output columns.
"""
