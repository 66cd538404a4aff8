"""Preparation of text corpora for training language models, one module per operator."""
