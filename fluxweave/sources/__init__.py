"""Readers and writers for input tables, downloads, archives, CSV exports and stored tables."""
