"""Preparing text corpora for model training: filtering, deduplication, extraction and mixing."""
