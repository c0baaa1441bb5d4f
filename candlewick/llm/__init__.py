"""Preparation of text, vectors, pages and conversations as training data."""
