"""Readers for staged tables and staged CSV export files."""
