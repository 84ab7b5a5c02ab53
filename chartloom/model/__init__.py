"""Table schemas and concept constants for the OMOP Common Data Model 5.4."""
