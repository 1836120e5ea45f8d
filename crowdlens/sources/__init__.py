"""Readers for input directories, topic dictionaries and message topics."""
