"""Structured Streaming versions of the reports, with restart-safe sinks."""
