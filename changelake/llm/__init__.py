"""Operators that prepare text, page and embedding tables as language-model training data."""
