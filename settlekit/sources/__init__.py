"""Readers for CDC extracts, settlement files and additional processor feeds."""
