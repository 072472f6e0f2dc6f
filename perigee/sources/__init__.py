"""Readers and writers of the three tables and of the external systems."""
