"""Tests for the spokewise library."""
