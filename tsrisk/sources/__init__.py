"""Readers for the input tables and the provider responses, uploads and logs they contain."""
