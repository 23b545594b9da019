"""Operators that clean, filter, score and encode text corpora for language-model training."""
