"""Operators that prepare web text, pages, chats and embeddings as training data for language models."""
