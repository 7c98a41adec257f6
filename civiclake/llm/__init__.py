"""Operators that turn a corpus of documents and embeddings into language-model training data."""
