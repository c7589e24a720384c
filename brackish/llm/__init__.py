"""Operators that prepare text corpora for language-model training, each usable on its own."""
