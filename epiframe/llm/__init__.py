"""Operators that prepare text corpora for training: deduplication, archives, quality, mixing, tokens."""
