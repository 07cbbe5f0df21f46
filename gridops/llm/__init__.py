"""Operators that turn raw documents, pages and vectors into training data.

Each module holds one operator with its own general interface; ``queries`` applies them to
the shared tables. Nothing outside this package imports it.
"""
