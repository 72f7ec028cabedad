"""Readers and writers for panel tables."""
