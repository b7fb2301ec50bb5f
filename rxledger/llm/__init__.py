"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents: duplicate removal at
document, line and passage level, quality and toxicity scoring, secret
detection, source mixing and sequence packing. ``jobs`` applies them to the
tables of one folder.
"""
