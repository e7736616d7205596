"""Readers for the feed's tables and raw export files."""
