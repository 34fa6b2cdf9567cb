"""Preparing text corpora for language-model training: one module per operation, each usable on its own."""
