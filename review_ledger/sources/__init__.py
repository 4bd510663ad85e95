"""Readers and writers for input tables, databases, text files, documents and stored tables."""
