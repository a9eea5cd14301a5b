"""Preparing text corpora, vectors and web pages for language-model training."""
