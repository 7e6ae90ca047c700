"""Readers and writers: landed tables, topics, training files and the weather service."""
