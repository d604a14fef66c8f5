"""Operators for preparing text corpora: extraction, deduplication, quality
rules, privacy, mixing, search, language-model scoring and tokenization."""
