"""Tests for how jobs scale with input size."""
