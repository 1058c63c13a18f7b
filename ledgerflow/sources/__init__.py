"""Readers: stored tables, statement files in each inbox format, exports."""
