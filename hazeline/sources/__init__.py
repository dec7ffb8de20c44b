"""Readers for input tables, raw feed files and the JSON documents they contain."""
