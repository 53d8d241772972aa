"""Corpus preparation for language models: cleaning, deduplication, labelling and encoding."""
