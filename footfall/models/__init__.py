"""Models trained on visitor behaviour."""
