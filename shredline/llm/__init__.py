"""Operators that prepare text for language-model training: deduplication, quality, privacy,
tokenization and packing. Nothing else in the package imports this subpackage."""
