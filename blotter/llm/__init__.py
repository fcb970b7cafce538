"""Operators that prepare text and embedding collections for model training."""
