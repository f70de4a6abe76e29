"""Readers of the raw topic and of archived reports."""
