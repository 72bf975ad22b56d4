"""Preparing text for training language models: deduplication, filters, search, archives, mixing."""
