"""Text corpus preparation for language-model training.

Each module provides one DataFrame operator, and ``jobs`` applies them to the tables in a source
directory. Documents have an integer ``doc_id`` and a ``text``. Operators that pass input columns
through overwrite those that share a name with an output column and are unaffected by any others.
"""
