"""Jobs that read stored tables, run operators and keep their results."""
