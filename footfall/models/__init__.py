"""Models trained on prepared events."""
