"""Preparation of text corpora for language-model training: filters, duplicates, scoring, tokens and packing."""
