"""Readers and writers of the order topic and the tables."""
