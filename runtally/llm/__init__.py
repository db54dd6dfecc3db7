"""Operators for preparing text and embedding corpora: duplicates, quality, safety, tokens, search, mixing."""
