"""Preparing text corpora for language-model training: filters, near-duplicate search, mixing and sharding."""
