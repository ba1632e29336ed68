"""Corpus operators for language-model training data: deduplication, filtering, scoring and mixing."""
