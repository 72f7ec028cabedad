"""Preparing language-model training data: filtering, deduplication, mixing, scoring, packing."""
