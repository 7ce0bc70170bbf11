"""Models trained on flight records."""
