"""Tests for reading files and publishing tables."""
