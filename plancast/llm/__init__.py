"""Corpus preparation for language-model training: filtering, deduplication, search, mixing, tokens."""
