"""Operators for preparing language-model training data.

Each module holds one operator; ``jobs`` applies them to stored tables.
"""
