"""Tests for barloom."""
