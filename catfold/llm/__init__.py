"""Operators for preparing language-model training data: filtering, deduplication,
tokenisation, archives and sharding of large text tables."""
