"""Operators that prepare text for training language models.

Each module holds one operator over ``documents``, ``pages`` or
``conversations``; ``jobs`` applies them to a folder of tables. Nothing else in
the library imports this package.
"""
