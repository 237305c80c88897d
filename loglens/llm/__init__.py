"""Preparation of text corpora for training: quality, duplicates, leaks, languages, mixing, token files."""
