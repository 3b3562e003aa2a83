"""Models trained on events and their features."""
