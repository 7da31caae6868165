"""Text-corpus operations for preparing language-model training data."""
