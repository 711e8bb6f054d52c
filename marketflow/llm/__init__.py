"""Cleaning, matching and scoring of text corpora for language-model training."""
