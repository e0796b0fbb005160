"""Preparing text corpora for model training: filtering, deduplication, packing, archives."""
