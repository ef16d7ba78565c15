"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and packing.

Nothing else in the library depends on this package.
"""
