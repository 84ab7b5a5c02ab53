"""Data quality reports for the model's constraints and plausibility rules."""
