"""Transformations from raw extracts to the curated users, trips, passes and feedback tables."""
