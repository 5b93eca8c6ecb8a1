"""Corpus preparation for language-model training: filtering, de-duplication,
decontamination, privacy, mixing and sharding of document tables."""
