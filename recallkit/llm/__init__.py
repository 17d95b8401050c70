"""Prepare text corpora for language-model training: filter, deduplicate, tokenize, format and pack."""
