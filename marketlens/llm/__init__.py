"""Corpus preparation for language-model training: archives, scans, filters, de-duplication and mixing."""
