"""Readers and writers for the hospital extract, delimited source files and the warehouse."""
