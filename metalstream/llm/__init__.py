"""Operators that prepare text, conversations and vectors for language-model training."""
