"""Data quality checks that explain what the refresh dropped, double-counted or could not map."""
