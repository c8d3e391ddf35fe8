"""Readers for the landed tables, the topic, the dump files and users."""
