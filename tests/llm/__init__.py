"""Tests for the text operators. All test text is synthetic."""
