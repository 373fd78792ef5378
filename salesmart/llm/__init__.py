"""Preparation of language-model training data: documents, pages, conversations and vectors."""
