"""Readers for the landed data: the manifest, the line tables, the run log and wide CSV files."""
