"""Operators for preparing language-model training data: tokens, duplicates, filters, packing and search."""
