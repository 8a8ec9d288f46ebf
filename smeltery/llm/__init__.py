"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding.

Nothing else in the library imports this package. See README.md in this directory for the operators.
"""
