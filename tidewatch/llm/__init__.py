"""Operators for preparing language-model training data: filters, near-duplicates, tokens, packing, archives, scoring."""
