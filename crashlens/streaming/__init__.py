"""Structured Streaming forms of the analyses that keep results current as rows arrive."""
