"""Readers and writers for input tables, CSV directories and persisted result tables."""
