"""Operators that prepare document, page and conversation tables for language-model training."""
