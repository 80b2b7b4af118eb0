"""Readers and parsers for landing tables of text lines, file round trips and models."""
