"""Readers for the feed tables, text-line folders and message topics."""
