"""Readers and writers: topic, document lake, relational tables and files."""
