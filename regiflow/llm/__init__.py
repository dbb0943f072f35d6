"""Operators that prepare text corpora for training: duplicate removal, quality, language, tokens, web archives."""
