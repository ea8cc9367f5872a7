"""Preparation of text corpora for training: filters, deduplication, scoring and packing."""
