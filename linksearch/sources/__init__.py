"""Readers and writers for the dump, hand-off text, index text, files, logs and the store."""
