"""Derived tables and analyses built on the CDM."""
