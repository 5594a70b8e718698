"""Readers for stored tables and message feeds."""
