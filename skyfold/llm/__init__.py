"""Preparation of text corpora for language-model training: language, duplicates, secrets, packing, scoring, search."""
