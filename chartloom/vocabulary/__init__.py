"""Standard vocabulary loading and hierarchy traversal."""
