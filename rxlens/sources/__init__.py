"""Readers, schemas and the table store."""
