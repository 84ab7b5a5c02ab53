"""Map local codes to standard concepts and clinical domains."""
