"""Readers and writers: JSON lines, named splits."""
