"""Readers of the input tables and text files, and sinks for job output."""
