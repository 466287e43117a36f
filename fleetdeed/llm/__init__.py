"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization.

Nothing else in the library depends on this package.
"""
