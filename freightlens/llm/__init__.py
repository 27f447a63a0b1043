"""Preparation of text corpora for language-model training.

One module per operator: page reputation, document fingerprints, language
identification, near-duplicate grouping, archive fixity, quality rules, line
de-duplication, sharding, tokenization and sequence packing.
"""
