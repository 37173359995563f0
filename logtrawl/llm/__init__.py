"""Corpus preparation for language-model training: filtering, de-duplication,
decontamination, scoring, tokenizing and sharding of document tables."""
