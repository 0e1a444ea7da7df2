"""Readers and writers: input tables, CSV exports, progress files and committed outputs."""
