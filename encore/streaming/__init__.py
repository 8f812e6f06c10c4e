"""Structured Streaming jobs over the invoice and line feeds."""
