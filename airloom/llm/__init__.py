"""Operators that prepare text and embeddings for model training."""
