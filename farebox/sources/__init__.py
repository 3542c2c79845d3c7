"""Readers and writers for stored tables, landed files, feeds and the lake."""
