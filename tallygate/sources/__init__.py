"""Readers and writers for input tables, CSV feeds and stored tables."""
