"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this subpackage. ``README.md`` in this directory describes
the operators, and ``reports`` applies each of them to a directory of tables.
"""
