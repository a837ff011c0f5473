"""Readers for the national tables and for raw input files."""
