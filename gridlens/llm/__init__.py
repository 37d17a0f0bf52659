"""Preparation of text and embedding corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``jobs`` applies them to the
tables of a folder, and ``corpus_pipeline`` chains five of them.
"""
