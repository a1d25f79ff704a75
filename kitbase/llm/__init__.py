"""Operators that prepare text corpora, vectors, chats and web archives for model training."""
