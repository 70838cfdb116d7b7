"""Preparing text corpora for training language models: cleaning, deduplication, search, mixing and output."""
