"""Operators for preparing language-model training text, and the queries built on them."""
