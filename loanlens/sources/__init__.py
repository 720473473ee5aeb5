"""Readers and writers of the lending tables."""
