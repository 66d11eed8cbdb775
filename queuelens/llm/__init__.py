"""Preparation of text for training language models: cleaning, filtering, de-duplication and encoding."""
