"""Readers for the feeds: landed tables, raw file directories, and strict JSON and CSV parsing."""
