"""Readers and writers for the raw feeds."""
