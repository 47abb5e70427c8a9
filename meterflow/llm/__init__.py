"""Operators that prepare text, pages and vectors as training data for language models.

Each module holds one operator with its own parameters; ``queries`` applies
them to whole tables.  Nothing else in the library imports this subpackage.
"""
