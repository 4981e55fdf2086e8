"""Preparation of language-model training text: filters, redaction, deduplication, packing."""
