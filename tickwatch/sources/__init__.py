"""Readers and writers for the landing tables, the topic log and seeds."""
