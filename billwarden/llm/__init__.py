"""Text corpus preparation for model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""
