"""Readers and writers: landed tables, raw page and station files, CSV extracts."""
