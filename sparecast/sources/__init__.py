"""Readers with fixed schemas, and sinks for result tables."""
