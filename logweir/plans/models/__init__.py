"""Models trained on stored traffic data."""
