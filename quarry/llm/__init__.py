"""Operators for preparing language-model training text: filtering, deduplication,
decontamination, redaction, formatting, scoring, sharding and packing."""
