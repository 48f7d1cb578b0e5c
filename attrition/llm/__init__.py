"""Preparation of text corpora for language-model training: packing, counting, matching, cleaning, mixing, search."""
