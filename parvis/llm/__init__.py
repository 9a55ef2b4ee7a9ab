"""Operators for preparing language-model training data: scoring, deduplication, decontamination, mixing, encoding."""
