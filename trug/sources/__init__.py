"""Readers for input tables, response pages and messages, and writers for job results."""
