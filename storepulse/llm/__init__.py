"""Operators for preparing language-model training data, and the jobs that apply them to whole tables.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.
"""
