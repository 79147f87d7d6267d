"""Operators for preparing language-model training data: text extraction, filtering, deduplication, mixing, formatting."""
