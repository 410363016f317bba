"""Readers for the crash extracts."""
