"""Operators that prepare text, web pages, conversations and vectors for model training."""
