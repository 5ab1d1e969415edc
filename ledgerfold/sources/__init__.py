"""Typed table scans and report sinks."""
