"""Detect near-duplicates by the Jaccard similarity of word n-grams."""
