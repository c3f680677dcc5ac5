"""Readers and writers for tables, message topics and the document store."""
