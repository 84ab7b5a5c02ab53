"""Builders for the CDM tables and their ID mappings."""
