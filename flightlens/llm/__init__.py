"""Preparation of text for training language models: cleaning, deduplication, encoding and scoring."""
