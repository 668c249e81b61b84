"""Preparing text corpora for model training: filtering, near-duplicate removal, search, packing and token files."""
