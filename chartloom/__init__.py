"""Spark jobs that transform hospital records into the OMOP Common Data Model (CDM) 5.4."""

__version__ = "0.1.0"
