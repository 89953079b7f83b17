"""Operators that prepare and measure text corpora for language-model training."""
