"""Operators for preparing language-model training text: tokenising,
deduplicating, filtering, redacting and sharding documents."""
