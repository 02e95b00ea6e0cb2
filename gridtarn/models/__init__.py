"""Models trained on historical job data."""
