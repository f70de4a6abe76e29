"""Structured Streaming views kept current as topic messages arrive."""
