"""Preparing text for training language models: scoring, deduplicating, cleaning, counting and mixing documents."""
