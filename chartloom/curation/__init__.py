"""Worklists and mapping suggestions for code map maintainers."""
