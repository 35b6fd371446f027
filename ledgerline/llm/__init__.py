"""Operators that prepare training text: cleaning, deduplication, tokens, search and mixing."""
